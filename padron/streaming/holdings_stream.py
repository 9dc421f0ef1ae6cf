"""Holding returns that keep landing: incremental cleaning, funnel and intake counts.

Every job reads the returns folder as a Structured Streaming file source with the
declared schema and keeps its progress in a checkpoint folder. Micro-batch
outputs are written with ``foreachBatch`` into partitions named by the batch id
(dynamic partition overwrite), so a batch replayed after a failure replaces its
own earlier output: a restart neither loses nor repeats rows.

``run`` drives a query to completion over what has landed so far
(``availableNow``); in production the same query runs with a processing-time
trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from padron.operators import holdings as H
from padron.operators import tabulate as TB
from padron.operators.returns import path_exists
from padron.sources.tables import HOLDING_RETURNS

LATE_AFTER_HOURS = 24
LEDGER_SCHEMA = "loaded_at timestamp, source string, day date, batch_id long"


def utc_day(ts):
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def file_stream(spark: SparkSession, schema, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder; a single file is streamed from its folder by name."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def read_stream(spark: SparkSession, returns_path: str, files_per_batch: int | None = None) -> DataFrame:
    return file_stream(spark, HOLDING_RETURNS, returns_path, files_per_batch)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_clean_holdings(spark: SparkSession, returns_path: str, out_dir: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Append clean holdings and quarantine dropped returns as batches land."""
    clean_path = os.path.join(out_dir, "clean_holdings")
    quarantine_path = os.path.join(out_dir, "quarantine")

    def each(batch: DataFrame, batch_id: int) -> None:
        _write_batch(H.clean_holdings(batch), clean_path, batch_id)
        _write_batch(H.rejected_returns(batch), quarantine_path, batch_id)

    return (
        read_stream(spark, returns_path, files_per_batch)
        .writeStream.foreachBatch(each)
        .option("checkpointLocation", os.path.join(out_dir, "_progress"))
        .trigger(availableNow=True)
        .start()
    )


def read_clean_holdings(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "clean_holdings")).select(*H.CLEAN_COLUMNS)


def start_funnel_counts(spark: SparkSession, returns_path: str, out_dir: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Keep the per-source funnel up to date: a running count per source and last stage.

    The streaming state holds one count per (source, last stage); dropped returns
    count under a null stage so their source is still listed. After each batch
    the complete state (a few rows per source) rewrites the funnel table.
    """
    funnel_path = os.path.join(out_dir, "funnel")
    staged = H.staged_returns(read_stream(spark, returns_path, files_per_batch))
    counts = staged.groupBy("source", "last_stage").agg(F.count(F.lit(1)).alias("holdings"))

    def each(state: DataFrame, batch_id: int) -> None:
        funnel = TB.funnel_report(state).select("source", "stage", "stage_name", "rows")
        funnel.write.mode("overwrite").parquet(funnel_path)

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(each)
        .option("checkpointLocation", os.path.join(out_dir, "_progress"))
        .trigger(availableNow=True)
        .start()
    )


def read_funnel(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "funnel"))


def start_intake_counts(spark: SparkSession, returns_path: str, out_dir: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Rows landed per source and UTC day, and how many landed over 24 hours after the source's first row.

    A source's first landing time can move earlier when an older row arrives
    late, which changes which earlier rows count as late. Each batch therefore
    updates a small state table (per source and day: rows and late rows, and
    the source's first landing time) from the previous batch's state:

    * a source whose first landing time did not move adds the batch's rows and
      its late rows;
    * a source whose first landing time moved (or is new) recounts: every row
      two or more days after that day is late, none on that day is, and the day
      after is counted exactly from the intake ledger, reading only that one
      (source, day) partition.

    The ledger keeps each landed row's (source, day, loaded_at), partitioned by
    source, day and batch. State snapshots are kept per batch id, so a replayed
    batch recomputes from the previous snapshot and replaces its own.
    """
    ledger = os.path.join(out_dir, "ledger")
    state_path = os.path.join(out_dir, "state")
    late = F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")

    def each(batch: DataFrame, batch_id: int) -> None:
        landed = batch.select("source", utc_day(F.col("loaded_at")).alias("day"), "loaded_at")
        (
            # Brought together first, or every task would write a file for nearly every source and day.
            landed.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .hint("rebalance", "source", "day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("source", "day", "batch_id")
            .parquet(ledger)
        )
        spark_ = batch.sparkSession
        prev = _previous_state(spark_, state_path, batch_id)
        first = landed.groupBy("source").agg(F.min("loaded_at").alias("batch_first"))
        prev_first = prev.groupBy("source").agg(F.min("first_loaded").alias("prev_first"))
        firsts = first.join(prev_first, "source", "full").select(
            "source", "prev_first", F.least("prev_first", "batch_first").alias("first_loaded")
        )
        moved = firsts.where(F.col("prev_first").isNull() | (F.col("first_loaded") < F.col("prev_first")))
        steady = firsts.where(F.col("prev_first").isNotNull() & (F.col("first_loaded") == F.col("prev_first")))

        batch_days = landed.join(firsts.select("source", "first_loaded"), "source").groupBy("source", "day").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("loaded_at") > F.col("first_loaded") + late).alias("late_rows"),
        )
        all_days = (
            prev.select("source", "day", "rows", "late_rows")
            .unionByName(batch_days)
            .groupBy("source", "day")
            .agg(F.sum("rows").alias("rows"), F.sum("late_rows").alias("late_rows"))
        )
        kept = all_days.join(steady.select("source", "first_loaded"), "source")
        recount = all_days.join(moved.select("source", "first_loaded"), "source")
        boundary_day = F.date_add(utc_day(F.col("first_loaded")), 1)
        edges = moved.select("source", "first_loaded", boundary_day.alias("day"))
        exact = (
            spark_.read.schema(LEDGER_SCHEMA).parquet(ledger)
            .join(edges, ["source", "day"])
            .where(F.col("batch_id") <= batch_id)
            .groupBy("source", "day")
            .agg(F.count_if(F.col("loaded_at") > F.col("first_loaded") + late).alias("edge_late"))
        )
        recounted = recount.join(exact, ["source", "day"], "left").select(
            "source",
            "day",
            "rows",
            F.when(F.col("day") >= F.date_add(utc_day(F.col("first_loaded")), 2), F.col("rows"))
            .when(F.col("day") == boundary_day, F.coalesce(F.col("edge_late"), F.lit(0)))
            .otherwise(F.lit(0))
            .alias("late_rows"),
            "first_loaded",
        )
        state = kept.select("source", "day", "rows", "late_rows", "first_loaded").unionByName(recounted)
        (
            state.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(state_path)
        )

    return (
        read_stream(spark, returns_path, files_per_batch)
        .writeStream.foreachBatch(each)
        .option("checkpointLocation", os.path.join(out_dir, "_progress"))
        .trigger(availableNow=True)
        .start()
    )


def _previous_state(spark: SparkSession, state_path: str, batch_id: int) -> DataFrame:
    schema = "source string, day date, rows bigint, late_rows bigint, first_loaded timestamp, batch_id long"
    # Only a missing folder means a first batch; a state that cannot be read stops the stream.
    if not path_exists(spark, state_path):
        return spark.createDataFrame([], schema).drop("batch_id")
    states = spark.read.schema(schema).parquet(state_path)
    last = states.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
    if last is None:
        return spark.createDataFrame([], schema).drop("batch_id")
    return states.where(F.col("batch_id") == last).drop("batch_id")


def read_intake_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "source string, day date, rows bigint, late_rows bigint, first_loaded timestamp, batch_id long"
    states = spark.read.schema(schema).parquet(os.path.join(out_dir, "state"))
    last = states.agg(F.max("batch_id")).first()[0]
    return states.where(F.col("batch_id") == last).select("source", "day", "rows", "late_rows")
