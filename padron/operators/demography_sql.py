"""Reference SQL (DuckDB dialect) for the demography queries, over ``person_returns``."""

from __future__ import annotations

# Rural persons with a district, typed.
RURAL_PERSONS_SQL = (
    "SELECT source, row_no, district, lower(occupation) AS occupation, birthplace, "
    "TRY_CAST(NULLIF(regexp_extract(age, '^\\s*([+-]?(?:\\d+\\.?\\d*|\\.\\d+))\\s*$', 1), '') AS DOUBLE) AS age, "
    "literate, in_school, sex FROM person_returns WHERE setting = 'Rural' AND district IS NOT NULL"
)

DISTRICT_OCCUPATIONS_SQL = (
    f"SELECT district, occupation, count(*) AS persons FROM ({RURAL_PERSONS_SQL}) "
    "WHERE occupation IS NOT NULL GROUP BY 1, 2"
)

DISTRICT_BIRTHPLACES_SQL = (
    f"SELECT district, birthplace, count(*) AS persons FROM ({RURAL_PERSONS_SQL}) "
    "WHERE birthplace IS NOT NULL GROUP BY 1, 2"
)

FARMER_ORIGINS_SQL = (
    f"SELECT district, birthplace, count(*) AS persons FROM ({RURAL_PERSONS_SQL}) "
    "WHERE occupation IN ('chacarero', 'agricultor', 'estanciero') AND birthplace IS NOT NULL GROUP BY 1, 2"
)

MINOR_INDICATORS_SQL = (
    "WITH r AS (SELECT *, coalesce(age < 14, false) AS minor FROM (" + RURAL_PERSONS_SQL + ")) "
    "SELECT district, "
    "count(*) FILTER (WHERE minor AND literate = 'si') / NULLIF(count(*) FILTER (WHERE minor), 0) AS literate_share, "
    "count(*) FILTER (WHERE minor AND in_school = 'si') / NULLIF(count(*) FILTER (WHERE minor), 0) AS school_share, "
    "count(*) FILTER (WHERE minor AND occupation IS NOT NULL) / NULLIF(count(*) FILTER (WHERE minor), 0) AS occupation_share, "
    "count(*) FILTER (WHERE minor) AS minors, count(*) FILTER (WHERE minor AND sex = 'Mujer') AS girls, "
    "count(*) FILTER (WHERE minor AND sex = 'Varón') AS boys FROM r GROUP BY district"
)

DEMOGRAPHY_REPORT_SQL = (
    f"SELECT 'occupation' AS \"table\", occupation AS value, sum(persons)::BIGINT AS persons FROM ({DISTRICT_OCCUPATIONS_SQL}) GROUP BY 2 "
    f"UNION ALL SELECT 'birthplace', birthplace, sum(persons)::BIGINT FROM ({DISTRICT_BIRTHPLACES_SQL}) GROUP BY 2 "
    f"UNION ALL SELECT 'farmer_birthplace', birthplace, sum(persons)::BIGINT FROM ({FARMER_ORIGINS_SQL}) GROUP BY 2"
)

# Sheets of the demography workbooks and their numbers of data rows.
DISTRICT_WORKBOOKS_SQL = (
    f"WITH m AS ({MINOR_INDICATORS_SQL}), o AS ({DISTRICT_OCCUPATIONS_SQL}), b AS ({DISTRICT_BIRTHPLACES_SQL}), "
    f"f AS ({FARMER_ORIGINS_SQL}), t AS ({DEMOGRAPHY_REPORT_SQL}) "
    "SELECT district AS workbook, 'Menores Info' AS sheet, 1::BIGINT AS rows FROM m "
    "UNION ALL SELECT m.district, 'Profesion Counts', (SELECT count(*) FROM o WHERE o.district = m.district) FROM m "
    "UNION ALL SELECT m.district, 'Nacimiento Counts', (SELECT count(*) FROM b WHERE b.district = m.district) FROM m "
    "UNION ALL SELECT m.district, 'Agricultores Profesion', (SELECT count(*) FROM f WHERE f.district = m.district) FROM m "
    "UNION ALL SELECT 'aggregated_counts', 'Aggregated Menores Info', (SELECT count(*) FROM m) "
    "UNION ALL SELECT 'aggregated_counts', 'Aggregated Profesion Counts', (SELECT count(*) FROM t WHERE \"table\" = 'occupation') "
    "UNION ALL SELECT 'aggregated_counts', 'Aggregated Nacimiento Counts', (SELECT count(*) FROM t WHERE \"table\" = 'birthplace') "
    "UNION ALL SELECT 'aggregated_counts', 'Agricultores Profesion', (SELECT count(*) FROM t WHERE \"table\" = 'farmer_birthplace')"
)
