"""Session settings and shared output folders.

Jobs that write tables take an explicit output folder. A query without one writes to
the job's own folder under ``spark.padron.outputDir``, where a rerun replaces the
earlier output and streams and merges go on from it. Without that setting every run
gets a fresh folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), or in a local session under a private temporary one.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.padron.outputDir"
# How written tables are compressed: holdings take a quarter less than with Spark's default.
CODEC = "zstd"


def build_session(master: str | None = None, app_name: str = "padron") -> SparkSession:
    """A session with the settings the jobs rely on: UTC, adaptive execution, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; a local session without one gets a private one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="padron-checkpoint-"))
    return sc.getCheckpointDir()


def job_output_dir(spark: SparkSession, job: str) -> str:
    """The folder for the outputs of ``job``: lasting if an output folder is configured, else new."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return os.path.join(configured, job)
    return os.path.join(checkpoint_dir(spark), "padron-output", job, uuid.uuid4().hex)


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme that Spark would give it, so that workers mean the same place."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(location).toString().rstrip("/")


_SHIPPED_KEY = "spark.padron.shippedToWorkers"


def ship_to_workers(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per session).

    Jobs that run Python on executors (workbook and CSV codecs) pickle functions
    of this package by reference. In a local session the workers are processes
    of this machine, and a zip of the package is distributed with ``addPyFile``.
    On a cluster the package is installed on the executors (or passed with
    ``--py-files``), so nothing is built on the driver's local disk.
    """
    if spark.conf.get(_SHIPPED_KEY, "false") == "true" or not spark.sparkContext.master.startswith("local"):
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="padron-pkg-"), "padron.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.join("padron", os.path.relpath(full, package_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_KEY, "true")


def materialize(df):
    """Compute ``df`` once and cut its lineage, in the shared checkpoint folder.

    A reliable checkpoint recomputes its input to write the files unless the input
    is cached, so the frame is persisted first and released once the checkpoint
    files exist. A lost executor then recomputes from the checkpoint files, not
    from the original lineage.
    """
    from pyspark import StorageLevel

    checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out


def cache_small(df):
    """Compute a small result once and keep it in memory (spilling to disk).

    For aggregates of a few rows per source with a short lineage: if an executor
    holding a cached block is lost, the block is recomputed from that lineage.
    Large intermediates use ``materialize`` instead.
    """
    from pyspark import StorageLevel

    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def write_partitioned(df, path: str, *partition_by: str) -> None:
    """Write ``df`` as Parquet, replacing ``path``.

    Rows are brought together by the partition columns first, so that a partition gets few
    files however its rows are mixed in the input; a large partition is split over several tasks.
    """
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path, compression=CODEC)
    else:
        df.write.mode("overwrite").parquet(path, compression=CODEC)


@contextmanager
def unsorted_writes(spark: SparkSession, partitions: int = 64) -> Iterator[None]:
    """Tables written inside keep a file open per output partition instead of sorting a task's rows by partition first.

    For rows that come by partition anyway, so that a task has only a few. A task with more than ``partitions`` sorts the rest.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def write_table(df, path: str, *partition_by: str):
    """Write ``df`` as Parquet (replacing ``path``) and return it read back with its own schema.

    Reading back with the written schema keeps partition columns typed as they
    were: a file named ``123`` stays a string rather than being inferred as a number.
    """
    write_partitioned(df, path, *partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
