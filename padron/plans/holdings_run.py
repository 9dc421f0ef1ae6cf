"""The whole 1895 holdings run, from raw district returns to the combined report.

Layout under ``out_dir`` (every run replaces what an earlier run wrote there):

``holdings/``            clean holdings with ``last_stage`` and ``size_class_id``,
                         partitioned by ``source`` and ``last_stage``.
``stage_subsets/``       the six nested stage subsets, partitioned by ``subset`` (its name)
                         and ``source``; subset ``k`` holds the rows with ``last_stage >= k``.
``quarantine/rows/``     returns dropped by cleaning, with the reason.
``quarantine/files/``    input files that could not be read to their end, left out whole.
``district_report/``     per source: ``funnel``, ``class_summary`` (stages 4 and 5,
                         all classes) and ``tenure_crosstab`` (stages 4 and 5).
``combined/``            ``cuadro_inicial``, ``cuadro_con_cultivos``, ``cuadro_por_tenencia``.

Cleaning is narrow; the one large shuffle is the per-source aggregate behind all
reports, which combines map-side. Every report is then derived from that small
table, materialised once.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.operators import holdings as H
from padron.operators import tabulate as TB
from padron.session import write_partitioned as _write
from padron.session import CODEC, unsorted_writes, write_table
from padron.sources.binding import bind_holding_rows
from padron.sources.tables import HOLDING_RETURNS
from padron.sources.workbooks import read_workbooks

T = TypeVar("T")
HOLDINGS_COLUMNS = (*H.CLEAN_COLUMNS, "last_stage", "size_class_id")


def read_returns(spark: SparkSession, returns_path: str) -> DataFrame:
    """Raw returns with the declared schema; a damaged file fails the read."""
    return spark.read.schema(HOLDING_RETURNS).parquet(returns_path)


def _read_what_is_readable(spark: SparkSession, returns_path: str) -> DataFrame:
    return spark.read.schema(HOLDING_RETURNS).option("ignoreCorruptFiles", "true").parquet(returns_path)


DAMAGED_SCHEMA = "file string, reason string"


def damaged_files(spark: SparkSession, returns_path: str) -> DataFrame:
    """Files of ``returns_path`` that cannot be read to their end.

    The rows that each file declares, which are counted without reading its data, are compared
    with those that a full read gets from it.
    """
    tolerant = _read_what_is_readable(spark, returns_path)
    file = F.col("_metadata.file_path").alias("file")
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(returns_path).select(file)
    declared = tolerant.groupBy(file).agg(F.count("*").alias("declared"))
    # A hash that may be null cannot be counted without reading every column.
    values = F.nullif(F.xxhash64(*HOLDING_RETURNS.fieldNames()), F.lit(0))
    complete = tolerant.select(file, values.alias("value")).groupBy("file").agg(F.count("value").alias("complete"))
    return (
        listed.join(declared, "file", "left").join(complete, "file", "left")
        .where("declared IS NULL OR coalesce(complete, 0) < declared")
        .select("file", F.lit("cannot be read to its end").alias("reason"))
    )


def on_intact_files(spark: SparkSession, returns_path: str, quarantine: str, job: Callable[[DataFrame], T]) -> T:
    """``job`` on all returns, or if a file turns out damaged, on those of the intact files.

    Damaged files are left out whole and listed under ``quarantine``, so every return is
    either used or in a listed file. Nothing extra is read while all files are intact.
    """
    raw = read_returns(spark, returns_path)
    _write(spark.createDataFrame([], DAMAGED_SCHEMA), quarantine)
    try:
        return job(raw)
    except Exception as error:
        if "FAILED_READ_FILE" not in str(error) and "parquet" not in str(error).lower():
            raise
        _write(damaged_files(spark, returns_path), quarantine)
        damaged = spark.read.schema(DAMAGED_SCHEMA).parquet(quarantine)
        if damaged.isEmpty():
            raise
        named = _read_what_is_readable(spark, returns_path).select("*", F.col("_metadata.file_path").alias("file"))
        return job(named.join(damaged, "file", "left_anti").select(*raw.columns))


HOLDINGS_SCHEMA = (
    "source string, row_no bigint, loaded_at timestamp, holder string, tenure string, unit string, "
    "extent_present boolean, " + ", ".join(f"{c} double" for c in H.NUMERIC_CELLS) + ", last_stage int, size_class_id int"
)


# Schemas of the per-district report tables, for reading them back.
FUNNEL_SCHEMA = "source string, stage int, stage_name string, description string, rows bigint"
CLASS_SUMMARY_SCHEMA = (
    "source string, stage int, size_class_id int, size_class string, holdings bigint, "
    + ", ".join(f"{c} double" for c in H.NUMERIC_CELLS)
)
CROSSTAB_SCHEMA = "source string, stage int, size_class_id int, tenants bigint, sharecroppers bigint, owners bigint, extent double"


def read_report(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """A per-district report table (``funnel``, ``class_summary`` or ``tenure_crosstab``) of a run."""
    schema = {"funnel": FUNNEL_SCHEMA, "class_summary": CLASS_SUMMARY_SCHEMA, "tenure_crosstab": CROSSTAB_SCHEMA}[table]
    return spark.read.schema(schema).parquet(os.path.join(out_dir, "district_report", table))


def read_holdings(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(HOLDINGS_SCHEMA).parquet(os.path.join(out_dir, "holdings")).select(*HOLDINGS_COLUMNS)


def read_stage_subset(spark: SparkSession, out_dir: str, stage: int) -> DataFrame:
    """Stage subset ``stage`` of every source, as written under its name."""
    subsets = spark.read.schema(HOLDINGS_SCHEMA + ", subset string").parquet(os.path.join(out_dir, "stage_subsets"))
    return subsets.where(F.col("subset") == H.STAGE_NAMES[stage]).select(*HOLDINGS_COLUMNS)


def write_stage_subsets(spark: SparkSession, out_dir: str) -> None:
    """Write the six nested subsets of the holdings already in ``out_dir``.

    The holdings lie in files by source, so each subset is written as they are read, without a shuffle.
    """
    holdings = read_holdings(spark, out_dir)
    with unsorted_writes(spark):
        for stage, name in enumerate(H.STAGE_NAMES):
            subset = holdings.where(F.col("last_stage") >= stage).withColumn("subset", F.lit(name))
            mode = "append" if stage else "overwrite"
            subset.write.mode(mode).partitionBy("subset", "source").parquet(os.path.join(out_dir, "stage_subsets"), compression=CODEC)


def read_return_workbooks(spark: SparkSession, folder: str, profile: H.HoldingProfile = H.V3) -> tuple[DataFrame, DataFrame]:
    """(returns bound from the district workbooks in ``folder``, files that failed to decode)."""
    decoded = read_workbooks(spark, folder)
    failed = decoded.where(F.col("error").isNotNull()).select(F.col("source").alias("file"), F.col("error").alias("reason"))
    return bind_holding_rows(decoded, ward_by_name=profile.name != "v3"), failed


def holdings_census_run(
    spark: SparkSession, returns_path: str, out_dir: str, profile: H.HoldingProfile = H.V3, workbooks: bool = False
) -> DataFrame:
    """Run the whole job and return the combined crop table (read back from ``out_dir``).

    ``returns_path`` is a Parquet table of returns, or with ``workbooks`` a folder of
    district workbooks (first sheet, ward first, bound by position).
    """
    def clean(raw: DataFrame) -> None:
        kept = H.staged_returns(raw, profile).where(F.col("drop_reason").isNull()).select(*HOLDINGS_COLUMNS)
        _write(kept, os.path.join(out_dir, "holdings"), "source", "last_stage")
        _write(H.rejected_returns(raw, profile), os.path.join(out_dir, "quarantine", "rows"))

    files = os.path.join(out_dir, "quarantine", "files")
    if workbooks:
        raw, failed = read_return_workbooks(spark, returns_path, profile)
        _write(failed, files)
        clean(raw)
    else:
        on_intact_files(spark, returns_path, files, clean)

    holdings = read_holdings(spark, out_dir)
    dropped_sources = (
        spark.read.schema("source string").parquet(os.path.join(out_dir, "quarantine", "rows")).select("source").distinct()
    )
    with_dropped = holdings.unionByName(
        dropped_sources.select("source", *[F.lit(None).cast(t).alias(c) for c, t in _holdings_types(holdings)]),
        allowMissingColumns=False,
    )
    totals = write_table(TB.holding_totals(with_dropped), os.path.join(out_dir, "totals"))

    funnel = TB.funnel_report(totals)
    report = os.path.join(out_dir, "district_report")
    _write(funnel, os.path.join(report, "funnel"), "source")
    write_stage_subsets(spark, out_dir)
    _write(TB.class_summary(totals), os.path.join(report, "class_summary"), "source")
    _write(TB.tenure_crosstab(totals), os.path.join(report, "tenure_crosstab"), "source")

    stage4 = TB.class_table(totals, 4)
    combined = os.path.join(out_dir, "combined")
    _write(TB.combined_size_table(TB.area_share(stage4)), os.path.join(combined, "cuadro_inicial"))
    crops = write_table(TB.combined_crop_table(stage4), os.path.join(combined, "cuadro_con_cultivos"))
    _write(TB.combined_tenure_table(TB.district_tenure_pivot(stage4)), os.path.join(combined, "cuadro_por_tenencia"))
    return crops.orderBy("size_class_id")


def _holdings_types(holdings: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in holdings.schema.fields if f.name != "source"]


def clean_holdings_job(spark: SparkSession, returns_path: str, out_dir: str, profile: H.HoldingProfile = H.V3) -> DataFrame:
    """Clean the returns into ``clean_holdings/`` (partitioned by source) and ``quarantine/``.

    Returns the clean holdings as written. A rerun replaces the earlier output.
    """

    def clean(raw: DataFrame) -> DataFrame:
        written = write_table(H.clean_holdings(raw, profile), os.path.join(out_dir, "clean_holdings"), "source")
        _write(H.rejected_returns(raw, profile), os.path.join(out_dir, "quarantine", "rows"))
        return written

    return on_intact_files(spark, returns_path, os.path.join(out_dir, "quarantine", "files"), clean)


def holding_stages_job(spark: SparkSession, returns_path: str, out_dir: str, profile: H.HoldingProfile = H.V3) -> DataFrame:
    """Write clean holdings with stage and class into ``holdings/``, and their six stage subsets.

    A subset is read with ``read_stage_subset``. Returns the staged holdings as written.
    """

    def stage(raw: DataFrame) -> None:
        staged = H.holding_stages(raw, profile).select(*HOLDINGS_COLUMNS)
        _write(staged, os.path.join(out_dir, "holdings"), "source", "last_stage")

    on_intact_files(spark, returns_path, os.path.join(out_dir, "quarantine", "files"), stage)
    write_stage_subsets(spark, out_dir)
    return read_holdings(spark, out_dir).select(*HOLDINGS_COLUMNS)
