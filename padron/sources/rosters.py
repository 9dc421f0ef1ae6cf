"""Family roster CSV files as a Spark source.

A booklet is one CSV file in enumeration order, or a folder ``source=<name>`` of CSV files that go on one after the other, as Spark
writes them. Each file has a header. Order matters, and Spark reads a file in blocks, so the rows of each
block are counted first; a row's number is then its place in the block after all rows of the blocks before.
Headers are bound to fixed names by each file's own header row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Roster headers as written in the booklets and the names they bind to.
HEADER_NAMES = {
    "Nombre": "name",
    "Edad": "age",
    "Hijos": "children",
    "Sexo": "sex",
    "Estado Civil": "marital_status",
}
FIELDS = ("name", "age", "children", "sex", "marital_status")
# Columns read at most; booklets have five.
_MAX_COLUMNS = 30


def _cells(line: Column) -> Column:
    """The cells of a CSV line; missing and empty ones are null."""
    names = [f"c{i}" for i in range(_MAX_COLUMNS)]
    parsed = F.from_csv(line, ", ".join(f"{n} string" for n in names), {"escape": '"', "emptyValue": ""})
    # Inside the function the parsed line has a name, so that it is not parsed again for every cell.
    cells = F.transform(F.array(parsed), lambda p: F.array(*[p[n] for n in names]))
    return F.transform(cells[0], lambda c: F.nullif(c, F.lit("")))


def read_roster_csv(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Roster lines from every CSV file under ``folder``, numbered from 0 per booklet; empty cells are null.

    A cell cannot hold a line break.
    """
    lines = (
        spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).text(folder)
        .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id"))
    )
    blocks = lines.groupBy("file", "block").agg(F.min("id").alias("first"), F.count("*").alias("lines"), F.min_by("value", "id").alias("header"))
    folder_name, file_name = F.regexp_extract("file", "/source=([^/]*)/[^/]*$", 1), F.regexp_extract("file", "([^/]*)$", 1)
    # Paths come with blanks and accents encoded, but a plus sign stands for itself.
    name = F.url_decode(F.replace(F.when(folder_name != "", folder_name).otherwise(file_name), F.lit("+"), F.lit("%2B")))
    # The first line of a file is its header. These windows run over one row per block.
    in_booklet, in_file = Window.partitionBy("source").orderBy("file", "block"), Window.partitionBy("file").orderBy("block")
    numbered = (
        blocks.withColumns({"source": name, "titles": (F.col("block") == 0).cast("long"), "header": F.first("header").over(in_file)})
        .withColumn("before", F.sum(F.col("lines") - F.col("titles")).over(in_booklet) - F.col("lines"))
        .select("source", "file", "block", "first", "before", _cells(F.regexp_replace("header", r"^\x{FEFF}", "")).alias("header"))
    )
    titles = F.transform("header", lambda h: F.trim(h))
    places = [F.array_position(titles, F.lit(title)).cast("int").alias(f"at_{HEADER_NAMES[title]}") for title in HEADER_NAMES]
    rows = lines.join(numbered.select("*", *places), ["file", "block"]).where((F.col("block") > 0) | (F.col("id") > F.col("first")))
    cells = rows.select("source", (F.col("before") + F.col("id") - F.col("first")).alias("row_no"), _cells(F.col("value")).alias("cells"), *[f"at_{f}" for f in FIELDS])
    return cells.select("source", "row_no", *[F.when(F.col(f"at_{f}") > 0, F.get("cells", F.col(f"at_{f}") - 1)).alias(f) for f in FIELDS])
