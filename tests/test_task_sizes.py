"""What one task holds or writes does not grow with an input file."""

from __future__ import annotations

import glob
import os
import re

import pytest

from padron import queries as Q
from padron.operators.returns import dedupe_returns
from padron.session import unsorted_writes
from padron.sources.tables import read_table
from padron.streaming import holdings_stream as HS


def test_copies_are_sought_after_the_rows_are_dealt_out(spark, tables_small):
    plan = dedupe_returns(read_table(spark, tables_small, "holding_returns"))._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan[: plan.index("Exchange")] and "Aggregate" not in plan[plan.index("Exchange") :]


def test_training_rows_are_dealt_to_parts_of_bounded_size(spark, tables_small, monkeypatch):
    class Seen(Exception):
        pass

    def look(df):
        raise Seen(df._jdf.queryExecution().optimizedPlan().toString())

    monkeypatch.setattr(Q.SS, "materialize", look)
    with pytest.raises(Seen, match="RebalancePartitions"):
        Q.impute_missing_tenure(spark, tables_small)


def test_a_source_and_day_gets_one_file_from_a_batch(spark, scratch):
    landed, out = os.path.join(scratch, "landed"), os.path.join(scratch, "out")
    rows = spark.range(400).selectExpr("concat('s', id % 2) AS source", "id AS row_no", "timestamp'2020-01-01 10:00:00' + make_interval(0, 0, 0, int(id % 3)) AS loaded_at")
    rows.repartition(6).write.parquet(landed)
    HS.run(HS.start_intake_counts(spark, landed, out))
    assert len(glob.glob(f"{out}/ledger/*/*/*/*.parquet")) == 6
    assert sum(r.rows for r in HS.read_intake_counts(spark, out).collect()) == 400


def test_unsorted_writes_keep_rows_and_settings(spark, scratch):
    key, rows = "spark.sql.maxConcurrentOutputFileWriters", spark.range(0, 300, 1, 2).selectExpr("id", "id % 3 AS third")
    before = spark.conf.get(key, None)
    with unsorted_writes(spark, 2):
        rows.write.partitionBy("third").parquet(os.path.join(scratch, "t"))
    assert spark.conf.get(key, None) == before
    assert sorted(map(tuple, spark.read.parquet(os.path.join(scratch, "t")).select("id", "third").collect())) == [(i, i % 3) for i in range(300)]
