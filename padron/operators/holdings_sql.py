"""Reference SQL (DuckDB dialect) for the holdings queries.

Each constant states, in plain SQL over the raw ``holding_returns`` table, what
one query returns. The tests run them in DuckDB and compare with the Spark jobs.
They are written independently of the DataFrame code, as a second reading of
the same rules.
"""

from __future__ import annotations

from padron.functions.units import CELL_RULES
from padron.operators.holdings import STAGE_DESCRIPTIONS, STAGE_NAMES

_MEASURES = ["extent", "wheat", "maize", "flax", "barley", "alfalfa"]
_MACHINES = ["ploughs", "reapers", "rakes", "steam_threshers", "steam_engines", "water_engines", "pumps"]
_CELLS = ["holder", "tenure", "extent", "unit", *_MEASURES[1:], *_MACHINES]


def _plain(x: str) -> str:
    return (
        f"TRY_CAST(NULLIF(regexp_extract(replace({x}, ',', '.'), "
        f"'^\\s*([+-]?(?:\\d+\\.?\\d*|\\.\\d+))\\s*$', 1), '') AS DOUBLE)"
    )


def _rule_case(x: str, want: str) -> str:
    t = f"replace({x}, ',', '.')"
    branches = []
    for r in CELL_RULES:
        pat = f"(\\d+\\.?\\d*)\\s*{r.token}"
        n = f"TRY_CAST(regexp_extract({t}, '{pat}', 1) AS DOUBLE)"
        if want == "token":
            v = f"'{r.token}'"
        elif r.fixed is not None:
            v = f"{float(r.fixed)}::DOUBLE"
        elif r.divide_by is not None:
            v = f"{n} / {float(r.divide_by)}::DOUBLE"
        else:
            v = f"{n} * {float(r.multiply_by)}::DOUBLE"
        branches.append(f"WHEN regexp_matches({t}, '{pat}') THEN {v}")
    return "CASE " + " ".join(branches) + " END"


def _scaled(x: str) -> str:
    p = _plain(x)
    return (
        f"CASE WHEN unit IS NOT NULL AND extent IS NOT NULL THEN "
        f"CASE unit WHEN 'CC' THEN {p} * 1.68::DOUBLE WHEN 'M' THEN {p} * 0.001::DOUBLE "
        f"WHEN 'MC' THEN {p} * 0.0001::DOUBLE ELSE {p} END ELSE {p} END"
    )


_blank = "coalesce(ward, " + ", ".join(_CELLS) + ") IS NULL"
_illegible = " OR ".join(f"coalesce({c} = '?', false)" for c in ["extent", *_MEASURES[1:], *_MACHINES])

# Clean holdings, default profile: one row per kept return.
CLEAN_HOLDINGS_SQL = (
    "SELECT source, row_no, loaded_at, holder, "
    "CASE WHEN upper(substr(coalesce(tenure, 'nan'), 1, 1)) <> '' THEN upper(substr(coalesce(tenure, 'nan'), 1, 1)) END AS tenure, "
    "CASE WHEN unit IS NOT NULL AND extent IS NOT NULL THEN 'H' ELSE unit END AS unit, "
    "extent IS NOT NULL AS extent_present, "
    + ", ".join(f"coalesce({_scaled(c)}, {_rule_case(c, 'value')}) AS {c}" for c in _MEASURES)
    + ", "
    + ", ".join(f"{_plain(c)} AS {c}" for c in _MACHINES)
    + f" FROM holding_returns WHERE NOT ({_blank}) AND NOT ({_illegible})"
)

_STAGES = (
    "SELECT *, "
    "CASE WHEN holder IS NULL THEN 0 WHEN NOT extent_present THEN 1 WHEN tenure IS NULL THEN 2 "
    "WHEN upper(tenure) NOT IN ('A', 'M', 'P') THEN 3 "
    "WHEN coalesce(wheat >= 1, false) OR coalesce(maize >= 1, false) OR coalesce(flax >= 1, false) "
    "OR coalesce(barley >= 10, false) THEN 5 ELSE 4 END AS last_stage, "
    "CASE WHEN extent IS NULL OR extent < 0 THEN NULL WHEN extent <= 10 THEN 1 WHEN extent <= 100 THEN 2 "
    "WHEN extent <= 200 THEN 3 WHEN extent <= 300 THEN 4 WHEN extent <= 500 THEN 5 WHEN extent <= 1000 THEN 6 "
    "WHEN extent <= 1250 THEN 7 WHEN extent <= 2500 THEN 8 ELSE 9 END AS size_class_id "
    f"FROM ({CLEAN_HOLDINGS_SQL})"
)

# Clean holdings with their funnel stage and size class.
HOLDING_STAGES_SQL = (
    "SELECT source, row_no, loaded_at, tenure, extent, last_stage, size_class_id " f"FROM ({_STAGES})"
)

_stage_names = "[" + ", ".join(f"'{n}'" for n in STAGE_NAMES) + "]"
_stage_descriptions = "[" + ", ".join(f"'{d}'" for d in STAGE_DESCRIPTIONS) + "]"

# Per source of holding_returns and stage 0 to 5: holdings surviving the stage.
FUNNEL_REPORT_SQL = (
    "WITH s AS (" + _STAGES + "), src AS (SELECT DISTINCT source FROM holding_returns), "
    "st AS (SELECT range AS stage FROM range(6)) "
    "SELECT src.source, st.stage::INTEGER AS stage, "
    f"{_stage_names}[st.stage + 1] AS stage_name, {_stage_descriptions}[st.stage + 1] AS description, "
    "(SELECT count(*) FROM s WHERE s.source = src.source AND s.last_stage >= st.stage)::BIGINT AS rows "
    "FROM src CROSS JOIN st"
)

# Over all sources: holdings surviving each stage.
COMBINED_FUNNEL_SQL = (
    f"WITH f AS ({FUNNEL_REPORT_SQL}) SELECT stage, stage_name, sum(rows)::BIGINT AS rows FROM f GROUP BY stage, stage_name"
)

# Per source and class 1 to 9: stage-4 holdings, extent and share of the source's extent.
AREA_SHARE_SQL = (
    "WITH s AS (" + _STAGES + "), src AS (SELECT DISTINCT source FROM holding_returns), "
    "cl AS (SELECT range::INTEGER AS size_class_id FROM range(1, 10)), "
    "agg AS (SELECT source, size_class_id, count(*) AS holdings, sum(extent) AS extent FROM s "
    "WHERE last_stage >= 4 AND size_class_id IS NOT NULL GROUP BY 1, 2), "
    "g AS (SELECT src.source, cl.size_class_id, coalesce(agg.holdings, 0)::BIGINT AS holdings, "
    "coalesce(agg.extent, 0.0)::DOUBLE AS extent FROM src CROSS JOIN cl "
    "LEFT JOIN agg ON agg.source = src.source AND agg.size_class_id = cl.size_class_id) "
    "SELECT source, size_class_id, holdings, extent, "
    "CASE WHEN sum(extent) OVER (PARTITION BY source) = 0 THEN NULL "
    "ELSE extent / sum(extent) OVER (PARTITION BY source) * 100 END AS share_pct FROM g"
)

_labels = (
    "['Hasta 10 hectáreas', '11 a 100 hectáreas', '101 a 200 hectáreas', '201 a 300 hectáreas', "
    "'301 a 500 hectáreas', '501 a 1000 hectáreas', '1001 a 1250 hectáreas', '1250 a 2500 hectáreas', "
    "'más de 2500 hectáreas']"
)

# The flagship table: per class, holdings, extent and the mean of district shares.
COMBINED_SIZE_TABLE_SQL = (
    f"WITH a AS ({AREA_SHARE_SQL}), cl AS (SELECT range::INTEGER AS size_class_id FROM range(1, 10)) "
    f"SELECT cl.size_class_id, {_labels}[cl.size_class_id] AS size_class, "
    "coalesce(sum(a.holdings), 0)::BIGINT AS holdings, coalesce(sum(a.extent), 0.0)::DOUBLE AS extent, "
    "avg(a.share_pct) AS mean_share_pct FROM cl LEFT JOIN a ON a.size_class_id = cl.size_class_id "
    "GROUP BY cl.size_class_id"
)

_tenure_sums = (
    "coalesce(sum(CASE WHEN tenure = 'A' THEN 1 END), 0)::BIGINT AS tenants, "
    "coalesce(sum(CASE WHEN tenure = 'A' THEN extent END), 0.0)::DOUBLE AS tenant_extent, "
    "coalesce(sum(CASE WHEN tenure = 'M' THEN 1 END), 0)::BIGINT AS sharecroppers, "
    "coalesce(sum(CASE WHEN tenure = 'M' THEN extent END), 0.0)::DOUBLE AS sharecropper_extent, "
    "coalesce(sum(CASE WHEN tenure = 'P' THEN 1 END), 0)::BIGINT AS owners, "
    "coalesce(sum(CASE WHEN tenure = 'P' THEN extent END), 0.0)::DOUBLE AS owner_extent"
)

# Per source and class 1 to 9: stage-4 holders and hectares by tenure.
DISTRICT_TENURE_PIVOT_SQL = (
    "WITH s AS (" + _STAGES + "), src AS (SELECT DISTINCT source FROM holding_returns), "
    "cl AS (SELECT range::INTEGER AS size_class_id FROM range(1, 10)), "
    "r AS (SELECT * FROM s WHERE last_stage >= 4 AND size_class_id IS NOT NULL) "
    f"SELECT src.source, cl.size_class_id, {_tenure_sums} FROM src CROSS JOIN cl "
    "LEFT JOIN r ON r.source = src.source AND r.size_class_id = cl.size_class_id GROUP BY 1, 2"
)

# Per class 1 to 9 over all sources: stage-4 holders and hectares by tenure.
COMBINED_TENURE_TABLE_SQL = (
    "WITH s AS (" + _STAGES + "), cl AS (SELECT range::INTEGER AS size_class_id FROM range(1, 10)), "
    "r AS (SELECT * FROM s WHERE last_stage >= 4 AND size_class_id IS NOT NULL) "
    f"SELECT cl.size_class_id, {_tenure_sums} FROM cl LEFT JOIN r ON r.size_class_id = cl.size_class_id GROUP BY 1"
)

# Per source, stage 4 or 5 and occupied class: A, M, P counts and extent.
TENURE_CROSSTAB_SQL = (
    "WITH s AS (" + _STAGES + "), k AS (SELECT 4 AS stage UNION ALL SELECT 5) "
    "SELECT s.source, k.stage, s.size_class_id, "
    "count(*) FILTER (WHERE tenure = 'A') AS tenants, count(*) FILTER (WHERE tenure = 'M') AS sharecroppers, "
    "count(*) FILTER (WHERE tenure = 'P') AS owners, sum(extent) AS extent "
    "FROM s JOIN k ON s.last_stage >= k.stage WHERE s.size_class_id IS NOT NULL GROUP BY 1, 2, 3"
)

# Per class over all sources, from stage 4: holdings, extent, crops and mean share.
HOLDINGS_CENSUS_RUN_SQL = (
    f"WITH s AS ({_STAGES}), a AS ({AREA_SHARE_SQL}), cl AS (SELECT range::INTEGER AS size_class_id FROM range(1, 10)), "
    "r AS (SELECT size_class_id, count(*) AS holdings, sum(extent) AS extent, sum(wheat) AS wheat, sum(maize) AS maize, "
    "sum(flax) AS flax, sum(barley) AS barley, sum(alfalfa) AS alfalfa FROM s "
    "WHERE last_stage >= 4 AND size_class_id IS NOT NULL GROUP BY 1), "
    "m AS (SELECT size_class_id, avg(share_pct) AS mean_share_pct FROM a GROUP BY 1) "
    f"SELECT cl.size_class_id, {_labels}[cl.size_class_id] AS size_class, coalesce(r.holdings, 0)::BIGINT AS holdings, "
    "coalesce(r.extent, 0.0) AS extent, coalesce(r.wheat, 0.0) AS wheat, coalesce(r.maize, 0.0) AS maize, "
    "coalesce(r.flax, 0.0) AS flax, coalesce(r.barley, 0.0) AS barley, coalesce(r.alfalfa, 0.0) AS alfalfa, "
    "m.mean_share_pct FROM cl LEFT JOIN r USING (size_class_id) LEFT JOIN m USING (size_class_id)"
)

# Raw returns dropped by cleaning, with the reason and the cells holding '?'.
REJECTED_RETURNS_SQL = (
    "SELECT source, row_no, loaded_at, CASE WHEN " + _blank + " THEN 'blank' ELSE 'illegible' END AS reason, "
    "CASE WHEN " + _blank + " THEN []::VARCHAR[] ELSE list_filter(["
    + ", ".join(f"CASE WHEN {c} = '?' THEN '{c}' END" for c in ["extent", *_MEASURES[1:], *_MACHINES])
    + "], lambda x: x IS NOT NULL) END AS columns "
    f"FROM holding_returns WHERE ({_blank}) OR ({_illegible})"
)

# Every non-null area cell, read plainly and by the inline-unit rules.
PARSED_MEASURE_CELLS_SQL = " UNION ALL ".join(
    f"SELECT source, row_no, loaded_at, '{c}' AS measure, {c} AS raw, {_plain(c)} AS plain, "
    f"{_rule_case(c, 'token')} AS rule_token, {_rule_case(c, 'value')} AS rule_value "
    f"FROM holding_returns WHERE {c} IS NOT NULL"
    for c in _MEASURES
)

# Raw tenure spellings among kept returns, with their code.
TENURE_CODE_PROFILE_SQL = (
    "WITH k AS (SELECT tenure FROM holding_returns WHERE NOT (" + _blank + ") AND NOT (" + _illegible + ")) "
    "SELECT tenure AS tenure_raw, "
    "CASE WHEN upper(substr(coalesce(tenure, 'nan'), 1, 1)) <> '' THEN upper(substr(coalesce(tenure, 'nan'), 1, 1)) END AS code, "
    "coalesce(upper(substr(coalesce(tenure, 'nan'), 1, 1)) IN ('A', 'M', 'P'), false) AS accepted, "
    "count(*) AS holdings FROM k GROUP BY tenure"
)

# Raw unit spellings among kept returns, with their factor.
UNIT_PROFILE_SQL = (
    "WITH k AS (SELECT unit, extent FROM holding_returns WHERE NOT (" + _blank + ") AND NOT (" + _illegible + ")) "
    "SELECT unit AS unit_raw, CASE WHEN unit IS NULL THEN NULL WHEN unit = 'CC' THEN 1.68::DOUBLE "
    "WHEN unit = 'M' THEN 0.001::DOUBLE WHEN unit = 'MC' THEN 0.0001::DOUBLE ELSE 1.0::DOUBLE END AS factor, "
    "count(*) AS holdings, count(*) FILTER (WHERE unit IS NOT NULL AND extent IS NOT NULL) AS scaled FROM k GROUP BY unit"
)

# Rows equal in every column collapse to one.
DEDUPE_RETURNS_SQL = "SELECT DISTINCT * FROM holding_returns"

# One row per (source, row_no): the latest loaded version.
MERGE_RETURN_CORRECTIONS_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY source, row_no ORDER BY loaded_at DESC) AS rn "
    "FROM holding_returns) WHERE rn = 1"
)

# The flagship table over the current returns.
CURRENT_COMBINED_SIZE_TABLE_SQL = COMBINED_SIZE_TABLE_SQL.replace(
    "holding_returns", f"({MERGE_RETURN_CORRECTIONS_SQL})"
)

# The streamed funnel's final state: the funnel without descriptions.
STREAM_FUNNEL_COUNTS_SQL = f"SELECT source, stage, stage_name, rows FROM ({FUNNEL_REPORT_SQL})"

# Rows landed per source and UTC day, and those landed over 24 hours after the source's first row.
INTAKE_COUNTS_SQL = (
    "WITH r AS (SELECT source, loaded_at, min(loaded_at) OVER (PARTITION BY source) AS first_loaded FROM holding_returns) "
    "SELECT source, CAST(timezone('UTC', loaded_at) AS DATE) AS day, count(*) AS rows, "
    "count(*) FILTER (WHERE loaded_at > first_loaded + INTERVAL 24 HOURS) AS late_rows FROM r GROUP BY 1, 2"
)

_TYPED = (
    "SELECT *, "
    + ", ".join(f"coalesce({_scaled(c)}, {_rule_case(c, 'value')}) AS v_{c}" for c in _MEASURES)
    + ", "
    + ", ".join(f"{_plain(c)} AS v_{c}" for c in _MACHINES)
    + f" FROM holding_returns WHERE NOT ({_blank}) AND NOT ({_illegible})"
)
_AUDITED = ["extent", *_MEASURES[1:], *_MACHINES]

# Kept returns with cells that are written but could not be read as numbers.
CELL_PARSE_AUDIT_SQL = (
    "SELECT source, row_no, loaded_at, bad_columns, raw_values FROM (SELECT source, row_no, loaded_at, "
    "list_filter([" + ", ".join(f"CASE WHEN {c} IS NOT NULL AND v_{c} IS NULL THEN '{c}' END" for c in _AUDITED)
    + "], lambda x: x IS NOT NULL) AS bad_columns, "
    "list_filter([" + ", ".join(f"CASE WHEN {c} IS NOT NULL AND v_{c} IS NULL THEN {c} END" for c in _AUDITED)
    + f"], lambda x: x IS NOT NULL) AS raw_values FROM ({_TYPED})) WHERE len(bad_columns) > 0"
)

# Each stage-4 holding with the A, M, P counts of its source and class.
HOLDING_CLASS_COUNTS_SQL = (
    "WITH s AS (" + _STAGES + "), r AS (SELECT * FROM s WHERE last_stage >= 4 AND size_class_id IS NOT NULL), "
    "c AS (SELECT source, size_class_id, count(*) FILTER (WHERE tenure = 'A') AS tenants, "
    "count(*) FILTER (WHERE tenure = 'M') AS sharecroppers, count(*) FILTER (WHERE tenure = 'P') AS owners "
    "FROM r GROUP BY 1, 2) "
    "SELECT r.source, r.row_no, r.loaded_at, r.size_class_id, c.tenants, c.sharecroppers, c.owners "
    "FROM r JOIN c USING (source, size_class_id)"
)

# Per source, stage 4 or 5 and each class: holdings and the sums of area, crops and machines.
DISTRICT_REPORT_SQL = (
    "WITH s AS (" + _STAGES + "), src AS (SELECT DISTINCT source FROM holding_returns), "
    "cl AS (SELECT range::INTEGER AS size_class_id FROM range(1, 10)), k AS (SELECT 4 AS stage UNION ALL SELECT 5), "
    "r AS (SELECT s.*, k.stage FROM s JOIN k ON s.last_stage >= k.stage WHERE s.size_class_id IS NOT NULL) "
    f"SELECT src.source, k.stage, cl.size_class_id, {_labels}[cl.size_class_id] AS size_class, "
    "count(r.source)::BIGINT AS holdings, "
    + ", ".join(f"coalesce(sum(r.{c}), 0.0)::DOUBLE AS {c}" for c in _AUDITED)
    + " FROM src CROSS JOIN k CROSS JOIN cl LEFT JOIN r ON r.source = src.source AND r.stage = k.stage "
    "AND r.size_class_id = cl.size_class_id GROUP BY 1, 2, 3, 4"
)
