"""The whole 1914 land-ownership job: register files to per-file ownership tables.

Under ``out_dir``: ``rejected_files/`` lists files carrying neither header set
(missing required columns; skipped by every ownership job), ``owner_totals/``
the per-file owner totals, ``ownership_report/`` one table per accepted file,
partitioned by ``source`` (the file's own name) with rows in class order, and
optionally ``workbooks/`` one workbook per accepted file under its own name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.operators import ownership as OW
from padron.session import write_table
from padron.sources.tables import read_path
from padron.sources.workbooks import tag_table, write_workbooks

# Report column headers of the per-file workbook: class, owners, hectares.
REPORT_HEADERS = ("extension_h_bins", "Propietarios", "Hectareas")


def ownership_run(spark: SparkSession, files_path: str, rows_path: str, out_dir: str, workbooks: bool = False) -> DataFrame:
    files = read_path(spark, files_path, "register_files")
    rows = read_path(spark, rows_path, "register_rows")
    OW.rejected_files(files).write.mode("overwrite").parquet(os.path.join(out_dir, "rejected_files"))
    totals = OW.owner_totals(OW.eligible_parcels(OW.bind_register_rows(files, rows)))
    totals = write_table(totals, os.path.join(out_dir, "owner_totals"), "source")
    report = OW.ownership_report(totals)
    ordered = report.repartition("source").sortWithinPartitions("source", "size_class_id")
    written = write_table(ordered, os.path.join(out_dir, "ownership_report"), "source")
    if workbooks:
        sheet = written.select(
            "source", "size_class_id",
            F.col("size_class").alias(REPORT_HEADERS[0]), F.col("owners").alias(REPORT_HEADERS[1]),
            F.col("hectares").alias(REPORT_HEADERS[2]),
        )
        tagged = tag_table(
            sheet, F.col("source"), F.col("source"), "Sheet1", 0, order=["size_class_id"], columns=list(REPORT_HEADERS)
        )
        write_workbooks(tagged, os.path.join(out_dir, "workbooks"))
    return written.select("source", "size_class_id", "size_class", "owners", "hectares")
