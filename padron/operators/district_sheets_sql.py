"""Reference SQL (DuckDB dialect) for the district workbooks, over ``district_files`` and ``district_rows``."""

from __future__ import annotations

# Per file: its layout, and the places (from 1) of the ward and of the other columns.
_FILES = (
    "SELECT *, CASE WHEN len(others) = 19 THEN 1 WHEN len(headers) <= 17 THEN 3 END AS layout FROM ("
    "SELECT *, [i FOR i IN range(1, len(headers) + 1) IF coalesce(lower(headers[i]), '') = 'cuartel'] AS wards, "
    "[i FOR i IN range(1, len(headers) + 1) IF coalesce(lower(headers[i]), '') <> 'cuartel'] AS others FROM district_files)"
)
_OLDER = ["holder", "tenure", "extent", "unit", "", "", "pasture", "wheat", "maize", "flax", "barley", "alfalfa",
          "ploughs", "reapers", "rakes", "steam_threshers", "steam_engines", "water_engines", "pumps"]
_NEWER = [c for c in _OLDER if c not in ("", "pasture")]


def _cell(name: str) -> str:
    newer = f"CASE WHEN len(headers) > {_NEWER.index(name) + 1} THEN cells[{_NEWER.index(name) + 2}] END" if name in _NEWER else "NULL"
    return f"CASE layout WHEN 1 THEN cells[others[{_OLDER.index(name) + 1}]] ELSE {newer} END AS {name}"


# The rows of all accepted files as raw returns.
IMPORT_DISTRICT_SHEETS_SQL = (
    "SELECT source, row_no, layout, CASE layout WHEN 1 THEN cells[wards[1]] WHEN 3 THEN CASE WHEN len(headers) > 0 THEN cells[1] END END AS ward, "
    + ", ".join(_cell(c) for c in _OLDER if c)
    + f" FROM district_rows JOIN ({_FILES}) USING (source) WHERE layout IS NOT NULL"
)

# Per file: layout, keyword positions, whether the import agrees with them, and its rows.
DISTRICT_FILE_CHECK_SQL = (
    "SELECT source, sheet, layout, tenure_position, extent_position, coalesce(CASE layout "
    "WHEN 1 THEN tenure_position = others[2] - 1 AND extent_position = others[3] - 1 "
    "WHEN 3 THEN tenure_position = 2 AND extent_position = 3 END, false) AS in_place, "
    "(SELECT count(*) FROM district_rows r WHERE r.source = f.source) AS sheet_rows FROM (SELECT *, "
    "[i - 1 FOR i IN range(1, len(headers) + 1) IF contains(lower(headers[i]), 'explota')][1] AS tenure_position, "
    f"[i - 1 FOR i IN range(1, len(headers) + 1) IF contains(lower(headers[i]), 'extensi')][1] AS extent_position FROM ({_FILES})) f"
)
