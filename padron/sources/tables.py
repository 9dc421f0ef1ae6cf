"""The raw census tables and their declared schemas.

Every transcribed cell is text. Tables are read with a declared schema so that
types never depend on inference, and so that the scan prunes columns and pushes
filters down to Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MEASURES = ("extent", "wheat", "maize", "flax", "barley", "alfalfa")
CROPS = ("wheat", "maize", "flax", "barley", "alfalfa")
MACHINES = ("ploughs", "reapers", "rakes", "steam_threshers", "steam_engines", "water_engines", "pumps")
# Data cells of a holding return after the ward, in sheet order.
HOLDING_CELLS = ("holder", "tenure", "extent", "unit", *CROPS, *MACHINES)


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


HOLDING_RETURNS = T.StructType(
    [
        T.StructField("source", T.StringType(), True),
        T.StructField("row_no", T.LongType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
        *_text("ward", *HOLDING_CELLS),
    ]
)

PERSON_RETURNS = T.StructType(
    [
        T.StructField("source", T.StringType(), True),
        T.StructField("row_no", T.LongType(), True),
        *_text("district", "setting", "occupation", "birthplace", "age", "literate", "in_school", "sex"),
    ]
)

ROSTER_LINES = T.StructType(
    [
        T.StructField("source", T.StringType(), True),
        T.StructField("row_no", T.LongType(), True),
        *_text("name", "age", "children", "sex", "marital_status"),
    ]
)

REGISTER_FILES = T.StructType(
    [
        T.StructField("source", T.StringType(), True),
        T.StructField("sheet", T.StringType(), True),
        T.StructField("headers", T.ArrayType(T.StringType(), True), True),
    ]
)

REGISTER_ROWS = T.StructType(
    [
        T.StructField("source", T.StringType(), True),
        T.StructField("row_no", T.LongType(), True),
        T.StructField("cells", T.ArrayType(T.StringType(), True), True),
    ]
)

# District workbooks are listed and read like register workbooks.
SCHEMAS: dict[str, T.StructType] = {
    "holding_returns": HOLDING_RETURNS,
    "person_returns": PERSON_RETURNS,
    "roster_lines": ROSTER_LINES,
    "register_files": REGISTER_FILES,
    "register_rows": REGISTER_ROWS,
    "district_files": REGISTER_FILES,
    "district_rows": REGISTER_ROWS,
    "person_returns_1914": PERSON_RETURNS,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one census table from ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return read_path(spark, table_path(tables_dir, name), name)


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or folder holding table ``name``, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)

