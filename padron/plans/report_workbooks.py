"""Per-district workbooks of the holdings run, named after the input file.

For each district file ``<name>.xlsx``: ``<name>.xlsx`` with the clean table,
``<name>_tabla_final.xlsx`` with the six nested stage subsets (one sheet each)
and ``<name>_tabla_final_calculos.xlsx`` with the five report tables. No index
column is written. The first two go on in ``<name> (2).xlsx`` and so on, each workbook with the
next range of row numbers, so that no task has to hold a whole district.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.operators.holdings import CLEAN_COLUMNS, STAGE_NAMES
from padron.plans.holdings_run import read_holdings, read_report
from padron.sources.workbooks import ROWS_PER_WORKBOOK, read_workbooks, tag_table, write_nested_sheets, write_workbooks

# Report sheets of the per-district calculation workbook, in order.
REPORT_SHEETS = (
    "resultados_tablas",
    "titular_filtro_cultivo",
    "titular_filtro_tenencia",
    "titular_sinfiltro_cultivo",
    "titular_sinfiltro_tenencia",
)


def _stem(source):
    return F.regexp_replace(source, r"\.xlsx$", "")


def write_report_workbooks(spark: SparkSession, run_dir: str, out_dir: str, rows_per_workbook: int = ROWS_PER_WORKBOOK) -> DataFrame:
    """Write the three workbooks of every district from a holdings run folder; return the manifest."""
    holdings = read_holdings(spark, run_dir)
    funnel = read_report(spark, run_dir, "funnel")
    summary = read_report(spark, run_dir, "class_summary")
    crosstab = read_report(spark, run_dir, "tenure_crosstab")
    src = F.col("source")
    clean_cols = [c for c in CLEAN_COLUMNS if c != "source"]
    written = write_nested_sheets(
        holdings, out_dir, {"": ("Sheet1",), "_tabla_final": STAGE_NAMES}, F.col("last_stage"), ["row_no", "loaded_at"], clean_cols, rows_per_workbook
    )
    calc_book = F.concat(_stem(src), F.lit("_tabla_final_calculos"))
    calc_file = F.concat(calc_book, F.lit(".xlsx"))
    sheets = [
        (funnel.select("source", "stage", F.col("stage_name").alias("Nombre de hoja"), F.col("description").alias("Descripción"), F.col("rows").alias("Número de filas")), ["stage"], ["Nombre de hoja", "Descripción", "Número de filas"]),
        (summary.where("stage = 5"), ["size_class_id"], [c for c in summary.columns if c not in ("source", "stage", "size_class_id")]),
        (crosstab.where("stage = 5"), ["size_class_id"], ["size_class_id", "tenants", "sharecroppers", "owners", "extent"]),
        (summary.where("stage = 4"), ["size_class_id"], [c for c in summary.columns if c not in ("source", "stage", "size_class_id")]),
        (crosstab.where("stage = 4"), ["size_class_id"], ["size_class_id", "tenants", "sharecroppers", "owners", "extent"]),
    ]
    tables = [tag_table(df, calc_book, calc_file, name, i, order=order, columns=cols) for i, ((df, order, cols), name) in enumerate(zip(sheets, REPORT_SHEETS))]
    reports = write_workbooks(reduce(DataFrame.unionByName, tables), out_dir)
    return written.unionByName(reports).select("workbook", "file", "sheet", "rows")


COMBINED_FILE = "suma_de_partidos.xlsx"
COMBINED_SHEETS = ("Cuadro inicial", "Cuadro con cultivos", "Cuadro por tenencia")


def combined_report_workbook(spark: SparkSession, tables: list[DataFrame], out_dir: str) -> DataFrame:
    """Write the combined tables, one sheet each, as one workbook and return its numbers as read back.

    ``tables`` are the tables by size, by crops and by tenure, nine size classes each. The result has a row per
    sheet, class and measure; an empty cell is null.
    """
    book, file = F.lit(COMBINED_FILE), F.lit(COMBINED_FILE)
    sheets = [tag_table(df, book, file, name, i, order=["size_class_id"]) for i, (df, name) in enumerate(zip(tables, COMBINED_SHEETS))]
    write_workbooks(reduce(DataFrame.unionByName, sheets), out_dir)
    rows = read_workbooks(spark, out_dir, sheets=COMBINED_SHEETS)
    place = F.array_position("header", F.lit("size_class_id")).cast("int")
    cells = F.transform("header", lambda h, i: F.struct(h.alias("measure"), F.try_element_at("cells", i + 1).alias("value")))
    return (
        rows.select("sheet", F.element_at("cells", place).cast("int").alias("size_class_id"), F.explode(cells).alias("cell"))
        .where(~F.col("cell.measure").isin("size_class_id", "size_class"))
        .select("sheet", "size_class_id", "cell.measure", F.col("cell.value").cast("double").alias("value"))
    )
