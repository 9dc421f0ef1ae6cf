"""Run reference SQL in DuckDB over the same Parquet tables and compare with Spark."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "holding_returns", "person_returns", "roster_lines", "register_files", "register_rows",
    "district_files", "district_rows", "person_returns_1914",
)


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con.execute(sql).df()


def _norm(v):
    if hasattr(v, "tolist"):
        v = v.tolist()
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(spark_df, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    """The Spark result equals the expected rows as a multiset, floats within ``tol``."""
    columns = list(spark_df.columns)
    got = sorted(rows(spark_df.toPandas(), columns), key=_key)
    want = sorted(rows(expected, columns), key=_key)
    assert len(got) == len(want), f"row counts differ: {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w, tol), f"row differs:\n got  {g}\n want {w}"
