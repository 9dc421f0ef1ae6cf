"""The whole holdings job: outputs, stage subsets, and a damaged input file."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from padron.operators import holdings_sql as S
from padron.plans.holdings_run import holdings_census_run, read_holdings, read_stage_subset, write_stage_subsets
from tests.oracle import assert_same, duck


def test_run_quarantines_a_damaged_file_and_goes_on(spark, tables_small, scratch):
    folder = os.path.join(scratch, "returns")
    os.makedirs(folder)
    table = pq.read_table(os.path.join(tables_small, "holding_returns.parquet"))
    pq.write_table(table.slice(0, 1000), os.path.join(folder, "part-a.parquet"))
    pq.write_table(table.slice(1000), os.path.join(folder, "part-b.parquet"))
    # A deliberately damaged file, made up for the test.
    with open(os.path.join(folder, "damaged.parquet"), "wb") as f:
        f.write(b"not a parquet file")
    out = os.path.join(scratch, "out")
    result = holdings_census_run(spark, folder, out)
    assert_same(result, duck(tables_small, S.HOLDINGS_CENSUS_RUN_SQL), tol=1e-7)
    files = [r["file"] for r in spark.read.parquet(os.path.join(out, "quarantine", "files")).collect()]
    assert [os.path.basename(f) for f in files] == ["damaged.parquet"]
    stage4 = read_stage_subset(spark, out, 4).count()
    expected = duck(tables_small, f"SELECT count(*) AS n FROM ({S.HOLDING_STAGES_SQL}) WHERE last_stage >= 4")["n"][0]
    assert stage4 == expected
    again = holdings_census_run(spark, folder, out)
    assert again.count() == 9


def test_stage_subsets_are_written_without_a_shuffle(spark, tables_small, scratch):
    holdings_census_run(spark, os.path.join(tables_small, "holding_returns.parquet"), scratch)
    sc = spark.sparkContext
    sc.setJobGroup("stage subsets", "stage subsets")
    try:
        write_stage_subsets(spark, scratch)
        jobs = [sc.statusTracker().getJobInfo(j) for j in sc.statusTracker().getJobIdsForGroup("stage subsets")]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) >= 6 and all(len(job.stageIds) == 1 for job in jobs)
    for table in ("holdings", "stage_subsets"):
        file = glob.glob(os.path.join(scratch, table, "**", "*.parquet"), recursive=True)[0]
        assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"
    reached = [read_holdings(spark, scratch).where(F.col("last_stage") >= k).count() for k in range(6)]
    assert [read_stage_subset(spark, scratch, k).count() for k in range(6)] == reached
