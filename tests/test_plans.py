"""Plan checks: row-level work stays in the JVM and never funnels through one partition."""

from __future__ import annotations

import pytest

from padron.operators import demography as DG
from padron.operators import families as FM
from padron.operators import holdings as H
from padron.operators import ownership as OW
from padron.operators import returns as RT
from padron.operators import tabulate as TB
from padron.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def frames(spark, tables_small):
    returns = read_table(spark, tables_small, "holding_returns")
    files = read_table(spark, tables_small, "register_files")
    rows = read_table(spark, tables_small, "register_rows")
    persons = read_table(spark, tables_small, "person_returns")
    roster = read_table(spark, tables_small, "roster_lines")
    return {
        "clean_holdings": H.clean_holdings(returns),
        "holding_totals": TB.holding_totals(H.staged_returns(returns)),
        "owner_totals": OW.owner_totals(OW.eligible_parcels(OW.bind_register_rows(files, rows))),
        "minor_indicators": DG.minor_indicators(DG.rural_persons(persons)),
        "sequenced_roster": FM.sequenced_roster(FM.typed_roster(roster)),
    }


def test_no_python_in_row_level_plans(frames):
    for name, df in frames.items():
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_no_single_partition_exchange(frames):
    for name, df in frames.items():
        assert "SinglePartition" not in _plan(df), name


def test_filters_reach_the_scan(spark, tables_small):
    rural = DG.rural_persons(read_table(spark, tables_small, "person_returns"))
    assert "EqualTo(setting,Rural)" in _plan(rural)


def test_size_tables_read_no_cell_but_the_extent(spark, tables_small):
    plan = _plan(TB.holding_totals(H.staged_returns(read_table(spark, tables_small, "holding_returns"), cells=("extent",))))
    assert "_v_extent" in plan and "_v_wheat" not in plan and "_v_ploughs" not in plan


def test_merge_reads_only_touched_partitions(spark, tables_small, scratch, capsys):
    returns = read_table(spark, tables_small, "holding_returns")
    RT.merge_batch(spark, returns, scratch + "/current")
    one = returns.where(returns.source == returns.select("source").first().source)
    incoming = RT.current_returns(one).selectExpr("*", f"cast(row_no / {RT.ROW_BLOCK} as bigint) AS row_block")
    affected = RT.touched_blocks(spark, scratch + "/current", incoming)
    affected.explain("formatted")
    assert "PartitionFilters: [" in capsys.readouterr().out
    assert {r.source for r in affected.select("source").distinct().collect()} == {one.first().source}
    assert affected.count() == incoming.count()
