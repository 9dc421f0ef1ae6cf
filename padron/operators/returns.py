"""Keeping the holding returns current: repeats and re-sent corrections.

Returns land in batches. About one line in two hundred is loaded twice, and some
lines are sent again later with a corrected extent: same ``source`` and
``row_no``, a later ``loaded_at``. Two views follow:

* the *distinct* returns, where exact copies collapse to one row;
* the *current* returns, one row per ``(source, row_no)``: the latest version.

The current table is kept up to date by merging batches. The merge takes, per
key, the row with the greatest ``(loaded_at, values...)`` tuple, so it is
idempotent and does not depend on arrival order: merging the same batch twice, or
batches in any order, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from padron.session import materialize
from padron.sources.tables import HOLDING_RETURNS

RETURN_COLUMNS = [f.name for f in HOLDING_RETURNS.fields]
KEY = ("source", "row_no")
# Rows of a source are stored in blocks of row numbers, so a merge rewrites only
# the blocks that a batch touches. A full block is a file of a few hundred MB.
ROW_BLOCK = 4_000_000


def dedupe_returns(raw: DataFrame) -> DataFrame:
    """Rows equal in every column (nulls equal) collapse to one; all others stay.

    Copies are rare, so the rows are brought together first: looking for copies in each
    input split as well would hold nearly the whole split in memory.
    """
    return raw.select(*RETURN_COLUMNS).repartition(*KEY, "loaded_at").distinct()


def current_returns(raw: DataFrame) -> DataFrame:
    """One row per (source, row_no): the version with the latest ``loaded_at``.

    A single aggregation with map-side combine: the per-key maximum of a struct
    led by ``loaded_at``. Ties (exact copies) are equal structs.
    """
    values = [c for c in RETURN_COLUMNS if c not in KEY]
    latest = raw.groupBy(*KEY).agg(F.max(F.struct(*values)).alias("_latest"))
    return latest.select(*KEY, *[F.col(f"_latest.{c}").alias(c) for c in values])


def _with_block(df: DataFrame) -> DataFrame:
    return df.withColumn("row_block", (F.col("row_no") / F.lit(ROW_BLOCK)).cast("long"))


def merge_batch(spark: SparkSession, batch: DataFrame, table_path: str) -> DataFrame:
    """Upsert a batch of returns into the current-returns table at ``table_path``.

    The table is Parquet partitioned by ``source`` and ``row_block``. Only the
    partitions the batch touches are read, merged and rewritten (dynamic partition
    overwrite). The merged partitions are checkpointed to the shared checkpoint
    folder before they are written back, so the write never reads the files it is
    replacing and a lost executor recomputes from the checkpoint.
    """
    incoming = _with_block(current_returns(batch))
    if path_exists(spark, table_path):
        incoming = materialize(incoming)
        affected = touched_blocks(spark, table_path, incoming)
        both = affected.select(*RETURN_COLUMNS).unionByName(incoming.select(*RETURN_COLUMNS))
        merged = _with_block(current_returns(both))
    else:
        merged = incoming
    merged = materialize(merged)
    (
        merged.select(*RETURN_COLUMNS, "row_block")
        .repartition("source", "row_block")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source", "row_block")
        .parquet(table_path)
    )
    return read_current(spark, table_path)


def touched_blocks(spark: SparkSession, table_path: str, incoming: DataFrame) -> DataFrame:
    """The stored partitions that ``incoming`` has rows for; the scan lists no others.

    The driver, which lists every partition of the table anyway, gets one number for each
    touched one. Should two partitions share a number, both are merged, which changes nothing.
    """
    place = F.xxhash64("source", "row_block")
    touched = [r.place for r in incoming.select(place.alias("place")).distinct().collect()]
    return _read_blocks(spark, table_path).where(place.isin(touched))


def _read_blocks(spark: SparkSession, table_path: str) -> DataFrame:
    schema = T.StructType([*HOLDING_RETURNS.fields, T.StructField("row_block", T.LongType(), True)])
    return spark.read.schema(schema).parquet(table_path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The current-returns table, in the columns of ``holding_returns``."""
    return _read_blocks(spark, table_path).select(*RETURN_COLUMNS)
