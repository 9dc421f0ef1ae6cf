"""Running plain functions over Arrow batches of a DataFrame, and the corpus tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from padron.session import checkpoint_dir, ship_to_workers

# Rows handed to a function at once: keeps a worker's memory to a few hundred texts.
ROWS_AT_ONCE = 512

_SPARK_TYPES = {
    pa.int64(): "bigint",
    pa.int32(): "int",
    pa.float64(): "double",
    pa.bool_(): "boolean",
    pa.string(): "string",
    pa.binary(): "binary",
    pa.list_(pa.int64()): "array<bigint>",
    pa.list_(pa.string()): "array<string>",
}


def spark_schema(schema: pa.Schema) -> str:
    return ", ".join(f"`{f.name}` {_SPARK_TYPES[f.type]}" for f in schema)


def map_columns(df: DataFrame, fn: Callable[..., list], schema: pa.Schema) -> DataFrame:
    """Apply ``fn(*columns)`` to slices of ``df``; it returns one list per field of ``schema``.

    The columns arrive as Python lists with ``None`` for nulls. ``fn`` may return
    any number of rows. Nothing is kept from slice to slice.
    """
    ship_to_workers(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                out = fn(*(c.to_pylist() for c in part.columns))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, field.type) for values, field in zip(out, schema)], schema=schema
                )

    return df.mapInArrow(run, spark_schema(schema))


def read_corpus(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a corpus table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet")).select(*columns)


def keep(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared checkpoint folder and read back, so that it is computed once."""
    path = os.path.join(checkpoint_dir(df.sparkSession), "padron-corpus", name, uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
