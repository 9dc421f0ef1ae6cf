"""In which sittings each file's returns were loaded, kept up to date while returns keep landing.

Rows of one source belong to one session as long as none follows the one before by more than
``GAP_MINUTES``. The streaming state holds one entry per session. It is kept for good, so that a row counts however late
it lands, and joins two sessions if it falls between them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from padron.streaming.holdings_stream import read_stream

GAP_MINUTES = 30
SESSIONS_SCHEMA = "source string, session_start timestamp, session_end timestamp, rows bigint"


def loading_sessions(returns: DataFrame) -> DataFrame:
    """Per source and session: its first and last landing time, and its rows; for a stream or a table."""
    sessions = returns.groupBy("source", F.session_window("loaded_at", f"{GAP_MINUTES} minutes").alias("session"))
    return sessions.agg(F.min("loaded_at").alias("session_start"), F.max("loaded_at").alias("session_end"), F.count("*").alias("rows")).drop("session")


def start_loading_sessions(spark: SparkSession, returns_path: str, out_dir: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Rewrite the sessions under ``out_dir`` after each batch of landed returns; a restart goes on from the last one."""

    def each(sessions: DataFrame, batch_id: int) -> None:
        sessions.write.mode("overwrite").parquet(os.path.join(out_dir, "sessions"))

    return (
        loading_sessions(read_stream(spark, returns_path, files_per_batch))
        .writeStream.outputMode("complete")
        .foreachBatch(each)
        .option("checkpointLocation", os.path.join(out_dir, "_progress"))
        .trigger(availableNow=True)
        .start()
    )


def read_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(SESSIONS_SCHEMA).parquet(os.path.join(out_dir, "sessions"))


# Reference SQL (DuckDB dialect): every loading session of ``holding_returns``.
LOADING_SESSIONS_SQL = (
    "SELECT source, min(loaded_at) AS session_start, max(loaded_at) AS session_end, count(*) AS rows FROM ("
    "SELECT *, sum(starts) OVER (PARTITION BY source ORDER BY loaded_at, starts DESC ROWS UNBOUNDED PRECEDING) AS session FROM ("
    "SELECT source, loaded_at, CASE WHEN loaded_at - lag(loaded_at) OVER (PARTITION BY source ORDER BY loaded_at) <= INTERVAL 30 MINUTE "
    "THEN 0 ELSE 1 END AS starts FROM holding_returns)) GROUP BY source, session"
)
