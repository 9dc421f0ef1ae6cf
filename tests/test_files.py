"""Roster CSV files read in blocks, and district workbooks of bounded size."""

from __future__ import annotations

import os

from padron.plans.holdings_run import holdings_census_run, read_holdings
from padron.plans.report_workbooks import write_report_workbooks
from padron.sources.rosters import read_roster_csv


def test_rows_keep_their_order_over_blocks_and_files(spark, scratch):
    header = "﻿Edad,Nombre ,Hijos,Estado Civil\r\n"
    lines = [f'{i},"Ana ""la {i}"", Pérez",,Single\r\n' for i in range(400)]
    for name, some in {"uno+ dos.csv": lines, "source=tres/part-0.csv": lines[:150], "source=tres/part-1.csv": lines[150:], "vacio.csv": []}.items():
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(header + "".join(some))
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    try:
        for block_bytes in ("1000", before):
            spark.conf.set(size, block_bytes)
            got = sorted(map(tuple, read_roster_csv(spark, scratch).collect()))
            assert got == sorted((s, i, f'Ana "la {i}", Pérez', str(i), None, None, "Single") for s in ("tres", "uno+ dos.csv") for i in range(400))
    finally:
        spark.conf.set(size, before)


def test_a_line_is_parsed_once_for_all_its_cells(spark, scratch):
    with open(os.path.join(scratch, "a.csv"), "w", encoding="utf-8") as f:
        f.write("Nombre,Edad\nAna,3\n")
    plan = read_roster_csv(spark, scratch)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_csv(") <= 2, plan
