"""Register files processed as they land, each file's ownership table kept up to date.

Headers (``register_files``) and parcel rows (``register_rows``) may land in any order
and in several parts. Each micro-batch stores what landed, in shelves keyed by a hash of
the file's name, and tabulates again only the files that something landed for, from
their shelves. Their tables replace the earlier ones by dynamic partition overwrite; other
files are not touched, and a replayed batch rewrites exactly its own. Files that carry
neither header set are reported under ``rejected/`` and skipped. Progress is kept in the
checkpoint folder, so a restart resumes with what has not been processed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from padron.operators import ownership as OW
from padron.sources.tables import REGISTER_FILES, REGISTER_ROWS
from padron.streaming.holdings_stream import file_stream

SHELVES = 256
_ARRIVALS = "source string, sheet string, headers array<string>, row_no bigint, cells array<string>, kind string, shelf int, batch_id bigint"


def _arriving(spark: SparkSession, files_path: str, rows_path: str, files_per_batch: int | None) -> DataFrame:
    """Headers and parcel rows as one stream, told apart by ``kind``."""
    files = file_stream(spark, REGISTER_FILES, files_path, files_per_batch).withColumn("kind", F.lit("file"))
    rows = file_stream(spark, REGISTER_ROWS, rows_path, files_per_batch).withColumn("kind", F.lit("row"))
    return files.unionByName(rows, allowMissingColumns=True)


def _store(batch: DataFrame, batch_id: int, path: str) -> None:
    (
        batch.withColumn("shelf", F.pmod(F.xxhash64("source"), F.lit(SHELVES)).cast("int"))
        .withColumn("batch_id", F.lit(batch_id).cast("long"))
        .hint("rebalance", "kind", "shelf")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("kind", "shelf", "batch_id")
        .parquet(path)
    )


def arrivals_for_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """All that has landed so far for the files that batch ``batch_id`` brought something for.

    Only their shelves are read; at most ``SHELVES`` numbers pass through the driver.
    """
    arrivals = spark.read.schema(_ARRIVALS).parquet(path).where(F.col("batch_id") <= batch_id)
    touched = arrivals.where(F.col("batch_id") == batch_id).select("shelf", "source").distinct()
    shelves = [r.shelf for r in touched.select("shelf").distinct().collect()]
    return arrivals.where(F.col("shelf").isin(shelves)).join(touched.select("source"), "source", "left_semi")


def start_incremental_ownership(
    spark: SparkSession, files_path: str, rows_path: str, out_dir: str, files_per_batch: int | None = None
) -> StreamingQuery:
    report_path = os.path.join(out_dir, "ownership_report")
    rejected_path = os.path.join(out_dir, "rejected")
    arrivals_path = os.path.join(out_dir, "arrivals")

    def each(batch: DataFrame, batch_id: int) -> None:
        _store(batch, batch_id, arrivals_path)
        arrivals = arrivals_for_batch(batch.sparkSession, arrivals_path, batch_id)
        files = arrivals.where("kind = 'file'").select("source", "sheet", "headers", "batch_id")
        rows = arrivals.where("kind = 'row'").select("source", "row_no", "cells")
        rejected = OW.rejected_files(files.where(F.col("batch_id") == batch_id))
        (
            rejected.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(rejected_path)
        )
        report = OW.ownership_report(OW.owner_totals(OW.eligible_parcels(OW.bind_register_rows(files, rows))))
        (
            report.repartition("source")
            .sortWithinPartitions("source", "size_class_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("source")
            .parquet(report_path)
        )

    return (
        _arriving(spark, files_path, rows_path, files_per_batch)
        .writeStream.foreachBatch(each)
        .option("checkpointLocation", os.path.join(out_dir, "_progress"))
        .trigger(availableNow=True)
        .start()
    )


def read_report(spark: SparkSession, out_dir: str) -> DataFrame:
    path = os.path.join(out_dir, "ownership_report")
    schema = "size_class_id int, size_class string, owners bigint, hectares double, source string"
    return spark.read.schema(schema).parquet(path).select("source", "size_class_id", "size_class", "owners", "hectares")
