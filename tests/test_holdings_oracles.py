"""The holdings queries agree with their reference SQL on the medium tables."""

from __future__ import annotations

import pytest

from padron import queries as Q
from padron.operators import holdings_sql as S
from tests.oracle import assert_same, duck

CASES = [
    ("clean_holdings", S.CLEAN_HOLDINGS_SQL),
    ("holding_stages", S.HOLDING_STAGES_SQL),
    ("rejected_returns", S.REJECTED_RETURNS_SQL),
    ("parsed_measure_cells", S.PARSED_MEASURE_CELLS_SQL),
    ("funnel_report", S.FUNNEL_REPORT_SQL),
    ("combined_funnel", S.COMBINED_FUNNEL_SQL),
    ("area_share", S.AREA_SHARE_SQL),
    ("combined_size_table", S.COMBINED_SIZE_TABLE_SQL),
    ("district_tenure_pivot", S.DISTRICT_TENURE_PIVOT_SQL),
    ("combined_tenure_table", S.COMBINED_TENURE_TABLE_SQL),
    ("tenure_crosstab", S.TENURE_CROSSTAB_SQL),
    ("combined_crop_table", S.HOLDINGS_CENSUS_RUN_SQL),
    ("tenure_code_profile", S.TENURE_CODE_PROFILE_SQL),
    ("unit_profile", S.UNIT_PROFILE_SQL),
    ("cell_parse_audit", S.CELL_PARSE_AUDIT_SQL),
    ("holding_class_counts", S.HOLDING_CLASS_COUNTS_SQL),
    ("district_report", S.DISTRICT_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, tables_medium, name, sql):
    assert_same(getattr(Q, name)(spark, tables_medium), duck(tables_medium, sql), tol=1e-7)
