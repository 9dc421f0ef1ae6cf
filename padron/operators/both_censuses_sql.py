"""Reference SQL (DuckDB dialect) for the queries that bring the censuses of 1895 and 1914 together."""

from __future__ import annotations

from padron.operators.demography_sql import RURAL_PERSONS_SQL
from padron.operators.holdings_sql import CLEAN_HOLDINGS_SQL, HOLDING_STAGES_SQL, MERGE_RETURN_CORRECTIONS_SQL
from padron.operators.ownership_sql import BIND_REGISTER_ROWS_SQL

_RURAL_1914 = RURAL_PERSONS_SQL.replace("person_returns", "person_returns_1914")


def _plain(text: str) -> str:
    return f"trim(regexp_replace(lower(strip_accents({text})), '\\s+', ' ', 'g'))"


def _current(sql: str) -> str:
    """``sql`` over the latest version of every return."""
    return sql.replace("FROM holding_returns", f"FROM ({MERGE_RETURN_CORRECTIONS_SQL})")


_DISTRICT_OF = _plain("replace(regexp_replace(source, '\\.xlsx$', ''), '_', ' ')")
_PARCELS = (
    f"SELECT {_plain('district')} AS district, {_plain('given_name')} AS given_name, {_plain('surname')} AS surname, hectares, owner "
    f"FROM ({BIND_REGISTER_ROWS_SQL}) WHERE hectares > 1 AND prop IS DISTINCT FROM 'E'"
)
_NAMED = (
    "SELECT district, given_name || ' ' || surname AS name, count(*) AS parcels, sum(round(hectares * 100))::BIGINT / 100.0 AS hectares "
    f"FROM ({_PARCELS}) WHERE district <> '' AND given_name <> '' AND surname <> '' GROUP BY 1, 2"
)

# Names with a farm in a district in 1895 and land in it in 1914.
LANDHOLDERS_SQL = (
    f"SELECT district, name, holdings, extent, parcels, hectares FROM ({_NAMED}) JOIN ("
    f"SELECT {_DISTRICT_OF} AS district, {_plain('holder')} AS name, count(*) AS holdings, coalesce(sum(extent), 0.0) AS extent "
    f"FROM ({_current(CLEAN_HOLDINGS_SQL)}) GROUP BY 1, 2) USING (district, name) WHERE name <> ''"
)

# Pairs of owners' names in a district that differ by one slip.
NAME_VARIANTS_SQL = (
    f"WITH n AS ({_NAMED}) SELECT a.district, a.name, b.name AS variant, a.parcels, a.hectares, b.parcels AS variant_parcels, "
    "b.hectares AS variant_hectares FROM n a JOIN n b ON a.district = b.district AND a.name < b.name "
    "AND abs(length(a.name) - length(b.name)) <= 1 AND damerau_levenshtein(a.name, b.name) = 1"
)


def _persons(year: int, sql: str) -> str:
    farmers = "count(*) FILTER (WHERE occupation IN ('chacarero', 'agricultor', 'estanciero'))"
    return f"SELECT {_plain('district')} AS district, count(*) AS persons_{year}, {farmers} AS farmers_{year} FROM ({sql}) GROUP BY 1"


# Per district: persons, farmers, farms, owners and land in both years.
DISTRICT_PANEL_SQL = (
    "SELECT district, " + ", ".join(f"coalesce({c}, 0)::{t} AS {c}" for c, t in {
        "persons_1895": "BIGINT", "persons_1914": "BIGINT", "farmers_1895": "BIGINT", "farmers_1914": "BIGINT",
        "holdings": "BIGINT", "extent": "DOUBLE", "owners": "BIGINT", "hectares": "DOUBLE",
    }.items())
    + f" FROM ({_persons(1895, RURAL_PERSONS_SQL)}) FULL JOIN ({_persons(1914, _RURAL_1914)}) USING (district) "
    f"FULL JOIN (SELECT {_DISTRICT_OF} AS district, count(*) AS holdings, sum(extent) AS extent FROM ({_current(HOLDING_STAGES_SQL)}) "
    "WHERE last_stage >= 4 AND size_class_id IS NOT NULL GROUP BY 1) USING (district) "
    "FULL JOIN (SELECT district, count(DISTINCT owner) AS owners, sum(round(hectares * 100))::BIGINT / 100.0 AS hectares "
    f"FROM ({_PARCELS}) GROUP BY 1) USING (district) WHERE district <> ''"
)


def _occupations(year: int, sql: str) -> str:
    return (
        f"SELECT {_plain('district')} AS district, {_plain('occupation')} AS occupation, {year} AS year FROM ({sql}) "
        f"WHERE {_plain('district')} <> '' AND {_plain('occupation')} <> ''"
    )


# Per district found in both years and occupation: persons, shares and the change in points.
OCCUPATION_SHIFT_SQL = (
    f"WITH p AS ({_occupations(1895, RURAL_PERSONS_SQL)} UNION ALL {_occupations(1914, _RURAL_1914)}), "
    "d AS (SELECT district, count(*) FILTER (WHERE year = 1895) AS n_1895, count(*) FILTER (WHERE year = 1914) AS n_1914 FROM p GROUP BY 1), "
    "o AS (SELECT district, occupation, count(*) FILTER (WHERE year = 1895) AS persons_1895, "
    "count(*) FILTER (WHERE year = 1914) AS persons_1914 FROM p GROUP BY 1, 2) "
    "SELECT district, occupation, persons_1895, persons_1914, 100.0 * persons_1895 / n_1895 AS share_1895, "
    "100.0 * persons_1914 / n_1914 AS share_1914, round(100.0 * persons_1914 / n_1914 - 100.0 * persons_1895 / n_1895, 6) AS shift_points "
    "FROM o JOIN d USING (district) WHERE n_1895 > 0 AND n_1914 > 0"
)
