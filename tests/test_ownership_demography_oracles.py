"""Ownership and demography queries agree with their reference SQL on the medium tables."""

from __future__ import annotations

import pytest

from padron import queries as Q
from padron.operators import demography_sql as D
from padron.operators import ownership_sql as O
from tests.oracle import assert_same, duck

CASES = [
    ("register_file_check", O.REGISTER_FILE_CHECK_SQL),
    ("register_header_inventory", O.REGISTER_HEADER_INVENTORY_SQL),
    ("bind_register_rows", O.BIND_REGISTER_ROWS_SQL),
    ("eligible_parcels", O.ELIGIBLE_PARCELS_SQL),
    ("owner_totals", O.OWNER_TOTALS_SQL),
    ("ownership_report", O.OWNERSHIP_REPORT_SQL),
    ("combined_ownership_report", O.COMBINED_OWNERSHIP_REPORT_SQL),
    ("multi_file_owners", O.MULTI_FILE_OWNERS_SQL),
    ("ownership_concentration", O.OWNERSHIP_CONCENTRATION_SQL),
    ("rural_persons", D.RURAL_PERSONS_SQL),
    ("district_occupations", D.DISTRICT_OCCUPATIONS_SQL),
    ("district_birthplaces", D.DISTRICT_BIRTHPLACES_SQL),
    ("farmer_origins", D.FARMER_ORIGINS_SQL),
    ("minor_indicators", D.MINOR_INDICATORS_SQL),
    ("demography_report", D.DEMOGRAPHY_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, tables_medium, name, sql):
    assert_same(getattr(Q, name)(spark, tables_medium), duck(tables_medium, sql), tol=1e-9)


def test_distinct_owner_estimate_within_five_percent(spark, tables_medium):
    exact = {r["source"]: r["n"] for r in duck(tables_medium, f"SELECT source, count(*) AS n FROM ({O.OWNER_TOTALS_SQL}) GROUP BY 1").to_dict("records")}
    got = {r["source"]: r["owners_estimate"] for r in Q.distinct_owners_approx(spark, tables_medium).collect()}
    assert set(got) == set(exact)
    for source, n in exact.items():
        assert abs(got[source] - n) <= 0.05 * n
