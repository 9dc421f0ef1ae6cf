"""Binding decoded workbook rows (header + cells) to the fixed table schemas.

Workbooks carry their own header rows. District returns are bound by position:
the ward column is dropped (the first column whatever its name, or the column
named ``cuartel`` after lower-casing and trimming for the positional profiles),
and the next sixteen cells become holder, tenure, extent, unit, the five crops
and the seven machines. Population workbooks are bound by header name. All of it
is column expressions over the array of cells: no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.functions.codes import trimmed
from padron.sources.tables import HOLDING_CELLS

# Name of the ward column for the profiles that drop it by name.
WARD_HEADER = "cuartel"
# Population workbook headers and the names they bind to: district, setting
# (rural or urban), occupation, birthplace, age, reads and writes, attends school, sex.
PERSON_HEADERS = (
    ("Partido", "district"),
    ("Condición", "setting"),
    ("Profesión", "occupation"),
    ("Lugar de nacimiento", "birthplace"),
    ("Edad", "age"),
    ("Lee y escribe", "literate"),
    ("Va a la escuela", "in_school"),
    ("Sexo", "sex"),
)
# Header keywords that find the extent and the tenure columns, ignoring case.
EXTENT_KEYWORD = "extensi"
TENURE_KEYWORD = "explota"


def normalized_headers(header: Column) -> Column:
    """Headers lower-cased and trimmed, for matching by name."""
    return F.transform(header, lambda h: F.lower(trimmed(h)))


def keyword_position(header: Column, keyword: str) -> Column:
    """1-based position of the first header containing ``keyword`` (ignoring case), 0 if none."""
    hits = F.transform(header, lambda h: F.coalesce(F.lower(h).contains(keyword.lower()), F.lit(False)))
    return F.array_position(hits, F.lit(True)).cast("int")


def bind_holding_rows(decoded: DataFrame, ward_by_name: bool = False) -> DataFrame:
    """Decoded district-return rows as ``holding_returns`` rows (``loaded_at`` is null)."""
    cells, header = F.col("cells"), F.col("header")
    if ward_by_name:
        ward_pos = F.array_position(normalized_headers(header), F.lit(WARD_HEADER)).cast("int")
        before = F.slice(cells, F.lit(1), F.greatest(ward_pos - 1, F.lit(0)))
        after = F.slice(cells, ward_pos + 1, F.greatest(F.size(cells) - ward_pos, F.lit(0)))
        data = F.when(ward_pos > 0, F.concat(before, after)).otherwise(cells)
        ward = F.when(ward_pos > 0, F.try_element_at(cells, ward_pos))
    else:
        data = F.slice(cells, F.lit(2), F.greatest(F.size(cells) - 1, F.lit(0)))
        ward = F.try_element_at(cells, F.lit(1))
    bound = decoded.where(F.col("error").isNull()).select(
        "source", "row_no", ward.alias("ward"), data.alias("_data")
    )
    return bound.select(
        "source",
        "row_no",
        F.lit(None).cast("timestamp").alias("loaded_at"),
        "ward",
        *[F.try_element_at(F.col("_data"), F.lit(i + 1)).alias(name) for i, name in enumerate(HOLDING_CELLS)],
    )


def bind_person_rows(decoded: DataFrame) -> DataFrame:
    """Decoded population rows as ``person_returns`` rows, each field by its header name."""
    header = F.col("header")
    fields = []
    for title, name in PERSON_HEADERS:
        pos = F.array_position(header, F.lit(title)).cast("int")
        fields.append(F.when(pos > 0, F.try_element_at(F.col("cells"), pos)).alias(name))
    return decoded.where(F.col("error").isNull()).select("source", "row_no", *fields)
