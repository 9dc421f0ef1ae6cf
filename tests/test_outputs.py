"""Outputs on disk: one workbook per district, damaged input files, and reruns."""

from __future__ import annotations

import os

import pytest

from padron import queries as Q
from padron.operators.families_sql import LABELLED_ROSTER_SQL
from padron.plans import holdings_run as R
from padron.plans.demography_run import write_district_workbooks
from padron.session import OUTPUT_DIR_KEY
from padron.sources.tables import read_table
from tests.oracle import assert_same, duck


def test_damaged_files_are_quarantined_whole(spark, tables_small, scratch):
    source = read_table(spark, tables_small, "holding_returns")
    folder, out = os.path.join(scratch, "returns"), os.path.join(scratch, "out")
    source.repartition(3).write.parquet(folder)
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part"))
    lost = spark.read.parquet(os.path.join(folder, parts[0])).count()
    os.rename(os.path.join(folder, parts[1]), os.path.join(folder, "part b ñ.parquet"))
    # Deliberately damaged, made up for the test; its checksum goes to another folder.
    os.rename(os.path.join(folder, f".{parts[0]}.crc"), os.path.join(scratch, "checksum"))
    with open(os.path.join(folder, parts[0]), "r+b") as f:
        f.seek(os.path.getsize(f.name) // 3)
        f.write(b"\x5a" * 4000)
    R.holdings_census_run(spark, folder, out)
    files = spark.read.parquet(os.path.join(out, "quarantine", "files")).collect()
    assert [os.path.basename(r.file) for r in files] == [parts[0]]
    rejected = spark.read.parquet(os.path.join(out, "quarantine", "rows")).count()
    assert R.read_holdings(spark, out).count() + rejected + lost == source.count()
    cleaned = R.clean_holdings_job(spark, folder, os.path.join(scratch, "clean"))
    assert cleaned.count() == R.read_holdings(spark, out).count()


def test_a_rerun_replaces_the_output(spark, tables_small, scratch):
    spark.conf.set(OUTPUT_DIR_KEY, scratch)
    try:
        first = Q.clean_holdings(spark, tables_small).count()
        assert Q.clean_holdings(spark, tables_small).count() == first
        merged = Q.merge_return_corrections(spark, tables_small).count()
        assert Q.merge_return_corrections(spark, tables_small).count() == merged
        streamed = Q.stream_clean_holdings(spark, tables_small).count()
        assert Q.stream_clean_holdings(spark, tables_small).count() == streamed
    finally:
        spark.conf.unset(OUTPUT_DIR_KEY)
    assert sorted(os.listdir(scratch)) == ["clean_holdings", "current_returns", "stream_clean_holdings"]


def test_combined_workbook_gives_its_numbers_back(spark, tables_small):
    values = {(r.sheet, r.size_class_id, r.measure): r.value for r in Q.combined_report_workbook(spark, tables_small).collect()}
    assert len(values) == 153
    for r in Q.combined_size_table(spark, tables_small).collect():
        for measure in ("holdings", "extent", "mean_share_pct"):
            for sheet in ("Cuadro inicial", "Cuadro con cultivos"):
                assert values[sheet, r.size_class_id, measure] == pytest.approx(r[measure])


def test_labelled_roster_matches_reference_sql(spark, tables_small):
    assert_same(Q.family_run_outputs(spark, tables_small), duck(tables_small, LABELLED_ROSTER_SQL))
