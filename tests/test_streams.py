"""Streams over returns that land in several files, with a restart, equal the batch results."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from padron.operators import holdings_sql as S
from padron.operators import ownership_sql as OS
from padron.streaming import holdings_stream as HS
from padron.streaming import ownership_stream as OWS
from tests.oracle import assert_same, duck


def _land_in_parts(src: str, folder: str, parts: int, sort_by: str | None = None) -> list[str]:
    table = pq.read_table(src)
    if sort_by:
        table = table.sort_by([(sort_by, "descending")])
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    return [table.slice(i * size, size) for i in range(parts)]


def _write_part(table, folder: str, i: int) -> None:
    pq.write_table(table, os.path.join(folder, f"part-{i:03d}.parquet"))


def test_clean_holdings_stream_restarts_without_loss_or_repeats(spark, tables_small, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    parts = _land_in_parts(os.path.join(tables_small, "holding_returns.parquet"), landing, 3)
    _write_part(parts[0], landing, 0)
    _write_part(parts[1], landing, 1)
    HS.run(HS.start_clean_holdings(spark, landing, out, files_per_batch=1))
    _write_part(parts[2], landing, 2)
    HS.run(HS.start_clean_holdings(spark, landing, out, files_per_batch=1))
    HS.run(HS.start_clean_holdings(spark, landing, out, files_per_batch=1))
    assert_same(HS.read_clean_holdings(spark, out), duck(tables_small, S.CLEAN_HOLDINGS_SQL), tol=1e-9)


def test_funnel_stream_equals_batch_funnel(spark, tables_small, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    for i, part in enumerate(_land_in_parts(os.path.join(tables_small, "holding_returns.parquet"), landing, 3)):
        _write_part(part, landing, i)
        HS.run(HS.start_funnel_counts(spark, landing, out, files_per_batch=1))
    assert_same(HS.read_funnel(spark, out), duck(tables_small, S.STREAM_FUNNEL_COUNTS_SQL))


def test_intake_counts_with_late_older_rows(spark, tables_small, scratch):
    """Newest rows land first, so each source's first landing time keeps moving earlier."""
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    parts = _land_in_parts(os.path.join(tables_small, "holding_returns.parquet"), landing, 4, sort_by="loaded_at")
    for i, part in enumerate(parts):
        _write_part(part, landing, i)
        HS.run(HS.start_intake_counts(spark, landing, out, files_per_batch=1))
    assert_same(HS.read_intake_counts(spark, out), duck(tables_small, S.INTAKE_COUNTS_SQL))


def test_incremental_ownership_equals_batch_report(spark, tables_medium, scratch):
    landing, out = os.path.join(scratch, "files"), os.path.join(scratch, "out")
    parts = _land_in_parts(os.path.join(tables_medium, "register_files.parquet"), landing, 4)
    for i, part in enumerate(parts):
        _write_part(part, landing, i)
        HS.run(OWS.start_incremental_ownership(spark, landing, os.path.join(tables_medium, "register_rows.parquet"), out))
    assert_same(OWS.read_report(spark, out), duck(tables_medium, OS.OWNERSHIP_REPORT_SQL))


def test_rows_that_land_after_their_header_are_counted(spark, tables_medium, scratch):
    """All headers first, then the parcels in parts that cut through files, some rows before their header."""
    files, rows, out = (os.path.join(scratch, d) for d in ("files", "rows", "out"))
    headers = _land_in_parts(os.path.join(tables_medium, "register_files.parquet"), files, 2)
    parcels = _land_in_parts(os.path.join(tables_medium, "register_rows.parquet"), rows, 3, sort_by="row_no")
    _write_part(headers[0], files, 0)
    _write_part(parcels[0], rows, 0)
    HS.run(OWS.start_incremental_ownership(spark, files, rows, out))
    _write_part(parcels[1], rows, 1)
    HS.run(OWS.start_incremental_ownership(spark, files, rows, out))
    _write_part(headers[1], files, 1)
    _write_part(parcels[2], rows, 2)
    HS.run(OWS.start_incremental_ownership(spark, files, rows, out))
    assert_same(OWS.read_report(spark, out), duck(tables_medium, OS.OWNERSHIP_REPORT_SQL))
