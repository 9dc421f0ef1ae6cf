"""Reference SQL (DuckDB dialect) for the ownership queries, over ``register_files`` and ``register_rows``."""

from __future__ import annotations

_SET1 = "['foto ', 'N° registro', 'partido', 'Apellido', 'Nombre', 'Sup.', 'prop']"
_SET2 = "['foto ', 'N° registro', 'partido', 'Propietario Apellido', 'Nombre', 'Superficie', 'prop']"

# Per register file: header set 1 or 2, acceptance and number of parcel rows.
REGISTER_FILE_CHECK_SQL = (
    "SELECT f.source, f.sheet, "
    f"CASE WHEN list_has_all(f.headers, {_SET1}) THEN 1 WHEN list_has_all(f.headers, {_SET2}) THEN 2 END AS header_set, "
    f"(list_has_all(f.headers, {_SET1}) OR list_has_all(f.headers, {_SET2})) AS accepted, "
    "(SELECT count(*) FROM register_rows r WHERE r.source = f.source)::BIGINT AS parcel_rows FROM register_files f"
)

_BOUND = (
    "WITH f AS (SELECT source, CASE WHEN list_has_all(headers, " + _SET1 + ") THEN " + _SET1
    + " WHEN list_has_all(headers, " + _SET2 + ") THEN " + _SET2 + " END AS wanted, headers FROM register_files), "
    "p AS (SELECT source, list_transform(wanted, lambda h: list_position(headers, h)) AS pos FROM f WHERE wanted IS NOT NULL), "
    "b AS (SELECT r.source, r.row_no, coalesce(r.cells[p.pos[1]], '-') AS photo, r.cells[p.pos[2]] AS record_no, "
    "r.cells[p.pos[3]] AS district, r.cells[p.pos[4]] AS surname, r.cells[p.pos[5]] AS given_name, "
    "r.cells[p.pos[6]] AS surface_raw, r.cells[p.pos[7]] AS prop FROM register_rows r JOIN p USING (source)) "
    "SELECT *, round_even(TRY_CAST(NULLIF(regexp_extract(surface_raw, '^\\s*([+-]?(?:\\d+\\.?\\d*|\\.\\d+))\\s*$', 1), '') "
    "AS DOUBLE) / 10000 * 100, 0) / 100 AS hectares, "
    "coalesce(surname, '-') || ' ' || coalesce(given_name, '-') AS owner FROM b"
)

# Parcel rows of accepted files, bound to fixed names, with hectares and owner key.
BIND_REGISTER_ROWS_SQL = _BOUND

# Parcels over one hectare and not marked E.
ELIGIBLE_PARCELS_SQL = (
    f"SELECT source, row_no, owner, hectares, prop FROM ({_BOUND}) WHERE hectares > 1 AND prop IS DISTINCT FROM 'E'"
)

# Per file and owner: parcels and hectares.
OWNER_TOTALS_SQL = (
    f"SELECT source, owner, count(*) AS parcels, sum(round(hectares * 100))::BIGINT / 100.0 AS hectares "
    f"FROM ({ELIGIBLE_PARCELS_SQL}) GROUP BY 1, 2"
)

_OWNER_LABELS = (
    "['Hasta 10 hectáreas', '11 a 100 hectáreas', '101 a 200 hectáreas', '201 a 500 hectáreas', "
    "'501 a 1000 hectáreas', '1001 a 2500 hectáreas', '2501 a 4999 hectáreas', 'más de 5000 hectáreas']"
)
_OWNER_CLASS = (
    "CASE WHEN hectares IS NULL OR hectares < 0 THEN NULL WHEN hectares <= 10 THEN 1 WHEN hectares <= 100 THEN 2 "
    "WHEN hectares <= 200 THEN 3 WHEN hectares <= 500 THEN 4 WHEN hectares <= 1000 THEN 5 WHEN hectares <= 2500 THEN 6 "
    "WHEN hectares <= 5000 THEN 7 ELSE 8 END"
)

# Per file and occupied owner class: owners and hectares.
OWNERSHIP_REPORT_SQL = (
    f"SELECT source, {_OWNER_CLASS}::INTEGER AS size_class_id, {_OWNER_LABELS}[{_OWNER_CLASS}] AS size_class, "
    f"count(*) AS owners, sum(round(hectares * 100))::BIGINT / 100.0 AS hectares FROM ({OWNER_TOTALS_SQL}) GROUP BY 1, 2, 3"
)

# Per occupied owner class over all files.
COMBINED_OWNERSHIP_REPORT_SQL = (
    f"SELECT size_class_id, size_class, sum(owners)::BIGINT AS owners, sum(round(hectares * 100))::BIGINT / 100.0 AS hectares "
    f"FROM ({OWNERSHIP_REPORT_SQL}) GROUP BY 1, 2"
)

# Owner keys present in two or more files.
MULTI_FILE_OWNERS_SQL = (
    f"SELECT owner, count(*) AS files, sum(parcels)::BIGINT AS parcels, sum(round(hectares * 100))::BIGINT / 100.0 AS hectares "
    f"FROM ({OWNER_TOTALS_SQL}) GROUP BY owner HAVING count(*) >= 2"
)

# Every header of every file, normalised, with its binding for accepted files.
REGISTER_HEADER_INVENTORY_SQL = (
    "WITH f AS (SELECT source, headers, CASE WHEN list_has_all(headers, " + _SET1 + ") THEN " + _SET1
    + " WHEN list_has_all(headers, " + _SET2 + ") THEN " + _SET2 + " END AS wanted FROM register_files), "
    "e AS (SELECT source, headers, wanted, unnest(range(len(headers))) AS position FROM f) "
    "SELECT source, position::INTEGER AS position, headers[position + 1] AS header, "
    "lower(regexp_replace(headers[position + 1], '^\\s+|\\s+$', '', 'g')) AS header_norm, "
    "CASE WHEN wanted IS NULL THEN NULL "
    + " ".join(
        f"WHEN list_position(headers, wanted[{i + 1}]) = position + 1 THEN '{name}'"
        for i, name in enumerate(["photo", "record_no", "district", "surname", "given_name", "surface", "prop"])
    )
    + " END AS bound_to FROM e"
)

# Per file: how unequally its owners hold land.
OWNERSHIP_CONCENTRATION_SQL = (
    "WITH r AS (SELECT source, hectares, count(*) OVER (PARTITION BY source) AS n, "
    "row_number() OVER (PARTITION BY source ORDER BY hectares) AS i FROM (" + OWNER_TOTALS_SQL + ")) "
    "SELECT source, count(*) AS owners, sum(hectares) AS hectares, sum((2 * i - n - 1) * hectares) / (count(*) * sum(hectares)) AS gini, "
    "100 * sum(CASE WHEN i > n - ceil(n / 10) THEN hectares ELSE 0 END) / sum(hectares) AS top_tenth_pct FROM r GROUP BY source"
)
