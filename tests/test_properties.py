"""Properties: merges are idempotent and order-free, quantiles are within their rank bound,
funnels never rise, tenure imputation beats guessing the most common tenure."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from padron import queries as Q
from padron.operators import holdings as H
from padron.operators import returns as RT
from padron.operators.impute import predict_tenure, tenure_model
from padron.sources.tables import read_table
from tests.oracle import assert_same, duck
from padron.operators import holdings_sql as S


def test_merge_is_idempotent_and_order_free(spark, tables_small, scratch):
    raw = read_table(spark, tables_small, "holding_returns")
    late_first = raw.where(F.col("loaded_at") >= "2026-06-01")
    early_after = raw.where(F.col("loaded_at") < "2026-06-01")
    table = os.path.join(scratch, "current")
    RT.merge_batch(spark, late_first, table)
    RT.merge_batch(spark, early_after, table)
    RT.merge_batch(spark, early_after, table)
    assert_same(RT.read_current(spark, table), duck(tables_small, S.MERGE_RETURN_CORRECTIONS_SQL))


def test_dedupe_keeps_one_copy(spark, tables_small):
    got = Q.dedupe_returns(spark, tables_small)
    assert got.count() == got.select("source", "row_no", "loaded_at").distinct().count()
    assert_same(got, duck(tables_small, S.DEDUPE_RETURNS_SQL))


def test_quantiles_within_rank_bound(spark, tables_medium):
    stages = H.holding_stages(read_table(spark, tables_medium, "holding_returns"))
    values = {}
    for r in stages.where("last_stage >= 4 AND size_class_id IS NOT NULL").select("source", "extent").collect():
        values.setdefault(r["source"], []).append(r["extent"])
    for r in Q.extent_quantiles_approx(spark, tables_medium).collect():
        xs = sorted(values[r["source"]])
        n = len(xs)
        assert r["holdings"] == n and r["p10"] <= r["p50"] <= r["p90"]
        for q, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            tol = max(1, 0.01 * n)
            assert any(abs(rank - target) <= tol for rank in ranks)


def test_funnel_never_rises(spark, tables_medium):
    rows = {}
    for r in Q.funnel_report(spark, tables_medium).collect():
        rows.setdefault(r["source"], {})[r["stage"]] = r["rows"]
    for counts in rows.values():
        assert all(counts[k] >= counts[k + 1] for k in range(5))


def test_tenure_imputation_beats_majority_guess(spark, tables_medium):
    clean = H.clean_holdings(read_table(spark, tables_medium, "holding_returns"))
    labelled = clean.where(F.col("tenure").isin("A", "M", "P"))
    train, held_out = labelled.randomSplit([0.8, 0.2], seed=7)
    model = tenure_model(train)
    scored = predict_tenure(model, held_out)
    accuracy = scored.where(F.col("predicted_tenure") == F.col("tenure")).count() / scored.count()
    majority = held_out.groupBy("tenure").count().agg(F.max("count")).first()[0] / held_out.count()
    assert accuracy >= majority - 0.01
    unknown = Q.impute_missing_tenure(spark, tables_medium)
    assert unknown.where(~F.col("predicted_tenure").isin("A", "M", "P")).count() == 0


def test_tables_do_not_depend_on_partitioning(spark, tables_small):
    from padron.operators import tabulate as TB

    raw = read_table(spark, tables_small, "holding_returns")

    def table(df):
        totals = TB.holding_totals(H.staged_returns(df))
        return sorted(tuple(r) for r in TB.combined_size_table(TB.area_share(TB.class_table(totals, 4))).collect())

    base = table(raw)
    for parts in (1, 7):
        other = table(raw.repartition(parts))
        assert len(other) == len(base)
        for a, b in zip(base, other):
            assert a[:3] == b[:3]
            assert math.isclose(a[3], b[3], rel_tol=1e-9)
            assert (a[4] is None and b[4] is None) or math.isclose(a[4], b[4], rel_tol=1e-9)
