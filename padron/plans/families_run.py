"""The whole family job: ordered rosters to a labelled roster and a family table.

Under ``out_dir``: ``labelled_roster/`` every roster row with its family label,
partitioned by ``source``; ``families/`` per family label over all rosters;
``booklet_families/`` per roster and label.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.functions.codes import given_names
from padron.operators import families as FM
from padron.session import write_table
from padron.sources.tables import read_path

ROSTER_COLUMNS = ("source", "row_no", "name", "given_name", "surname", "age", "children", "sex", "marital_status", "family")


def write_labelled_roster(spark: SparkSession, roster_path: str, out_dir: str) -> DataFrame:
    """Write every roster line with its names, age and family label, in row order; return it as written."""
    lines = read_path(spark, roster_path, "roster_lines")
    labels = FM.reconstruct(lines)[3]
    given = lines.select("source", "row_no", "name", given_names(F.col("name")).alias("given_name"), "children", "sex", "marital_status")
    labelled = given.join(labels, ["source", "row_no"]).select(*ROSTER_COLUMNS)
    ordered = labelled.repartitionByRange("source", "row_no").sortWithinPartitions("source", "row_no")
    return write_table(ordered, os.path.join(out_dir, "labelled_roster"))


def family_run(spark: SparkSession, roster_path: str, out_dir: str) -> DataFrame:
    labelled = write_labelled_roster(spark, roster_path, out_dir)
    families = write_table(FM.family_report(labelled), os.path.join(out_dir, "families"))
    write_table(FM.booklet_family_report(labelled), os.path.join(out_dir, "booklet_families"))
    return families
