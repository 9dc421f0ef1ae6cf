"""District workbooks of 1895 in two layouts: which one a file has, and its rows as named raw returns.

The older layout has 19 columns beside the ward, which can stand anywhere or be missing. The newer one has the ward first
and lacks nationality, persons and pasture. Cells are bound by position alone, so misspelt headers do no
harm, but columns in another order do; ``district_file_check`` finds those by keywords in the headers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.sources.binding import EXTENT_KEYWORD, TENURE_KEYWORD, WARD_HEADER, keyword_position
from padron.sources.tables import HOLDING_CELLS

OLDER_LAYOUT, NEWER_LAYOUT = 1, 3
OLDER_WIDTH = 19
NEWER_MAX_WIDTH = 17
# Columns of the older layout beside the ward; nationality and persons are not used.
OLDER_COLUMNS = (*HOLDING_CELLS[:4], None, None, "pasture", *HOLDING_CELLS[4:])
SHEET_COLUMNS = ("ward", *[c for c in OLDER_COLUMNS if c])


def _is_ward(header: Column) -> Column:
    return F.coalesce(F.lower(header) == WARD_HEADER, F.lit(False))


def sheet_layout(headers: Column) -> Column:
    """1 for the older layout, 3 for the newer one, null for neither."""
    others = F.size(F.filter(headers, lambda h: ~_is_ward(h)))
    return F.when(others == OLDER_WIDTH, OLDER_LAYOUT).when(F.size(headers) <= NEWER_MAX_WIDTH, NEWER_LAYOUT)


def column_places(headers: Column) -> Column:
    """For each of ``SHEET_COLUMNS`` the place of its cell, from 0; null where the file has none."""
    places = F.transform(headers, lambda h, i: F.struct(_is_ward(h).alias("ward"), i.alias("at")))
    ward = F.get(F.filter(places, lambda p: p["ward"]), F.lit(0))["at"]
    others = F.filter(places, lambda p: ~p["ward"])["at"]
    older = F.array(ward, *[F.get(others, F.lit(i)) for i, c in enumerate(OLDER_COLUMNS) if c])
    in_order = [c for c in SHEET_COLUMNS if c != "pasture"]
    newer = F.array(*[F.get(places, F.lit(in_order.index(c)))["at"] if c in in_order else F.lit(None).cast("int") for c in SHEET_COLUMNS])
    return F.when(sheet_layout(headers) == OLDER_LAYOUT, older).otherwise(newer)


def rejected_sheets(files: DataFrame) -> DataFrame:
    """Files in neither layout, with the reason."""
    reason = F.format_string("%d columns fit neither layout", F.size("headers"))
    return files.where(sheet_layout(F.col("headers")).isNull()).select("source", "sheet", reason.alias("reason"))


def import_district_sheets(files: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of all accepted files as raw returns; cells stay as written and blank rows stay."""
    headers = F.col("headers")
    bound = files.select("source", sheet_layout(headers).alias("layout"), column_places(headers).alias("places"))
    cells = [F.get("cells", F.get("places", F.lit(i))).alias(c) for i, c in enumerate(SHEET_COLUMNS)]
    return rows.join(bound.where(F.col("layout").isNotNull()), "source").select("source", "row_no", "layout", *cells)


def district_file_check(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Per file: its layout, where tenure and extent stand by header, and whether the import takes them from there."""
    headers = F.col("headers")

    def found(keyword: str) -> Column:
        place = keyword_position(headers, keyword)
        return F.when(place > 0, place - 1)

    def taken(column: str) -> Column:
        return F.get(column_places(headers), F.lit(SHEET_COLUMNS.index(column)))

    counts = rows.groupBy("source").agg(F.count(F.lit(1)).alias("sheet_rows"))
    checked = files.select(
        "source", "sheet", sheet_layout(headers).alias("layout"),
        found(TENURE_KEYWORD).alias("tenure_position"), found(EXTENT_KEYWORD).alias("extent_position"),
        taken("tenure").alias("_tenure"), taken("extent").alias("_extent"),
    )
    in_place = F.col("layout").isNotNull() & (F.col("tenure_position") == F.col("_tenure")) & (F.col("extent_position") == F.col("_extent"))
    return checked.join(counts, "source", "left").select(
        "source", "sheet", "layout", "tenure_position", "extent_position",
        F.coalesce(in_place, F.lit(False)).alias("in_place"), F.coalesce("sheet_rows", F.lit(0)).cast("bigint").alias("sheet_rows"),
    )
