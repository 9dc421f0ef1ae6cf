"""Folders of census files, some made damaged or incomplete for the test, and the sittings they were loaded in."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from padron.streaming import holdings_stream as HS
from padron.streaming import sessions_stream as ST
from tests.oracle import assert_same, duck
from tests.test_streams import _land_in_parts, _write_part


def test_sessions_are_the_same_however_rows_land(spark, tables_small, scratch):
    want = duck(tables_small, ST.LOADING_SESSIONS_SQL)
    source = os.path.join(tables_small, "holding_returns.parquet")
    # Newest rows first, then in the order of the file, so that later batches join sessions; each batch after a restart.
    for name, order in (("newest", "loaded_at"), ("as_filed", None)):
        landing, out = os.path.join(scratch, name), os.path.join(scratch, name + "_out")
        for i, part in enumerate(_land_in_parts(source, landing, 3, sort_by=order)):
            _write_part(part, landing, i)
            HS.run(ST.start_loading_sessions(spark, landing, out, files_per_batch=1))
        assert_same(ST.read_sessions(spark, out), want)


def test_a_gap_of_just_thirty_minutes_goes_on(spark):
    rows = [("a", "2020-01-01 10:00:00"), ("a", "2020-01-01 10:30:00"), ("a", "2020-01-01 11:00:00.000001"), ("b", "2020-01-01 10:10:00")]
    returns = spark.createDataFrame(rows, "source string, at string").selectExpr("source", "CAST(at AS timestamp) AS loaded_at")
    assert sorted((r.source, r.rows) for r in ST.loading_sessions(returns).collect()) == [("a", 1), ("a", 2), ("b", 1)]
