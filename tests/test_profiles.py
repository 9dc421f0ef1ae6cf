"""The older cleaning profiles: pasture as a crop, and their reports against a plain reading of the clean holdings."""

from __future__ import annotations

from collections import Counter, defaultdict

from padron import queries as Q
from padron.operators import district_sheets as DS
from padron.operators import holdings as H
from padron.operators import tabulate as TB
from padron.plans import profiles
from padron.plans.profiles import older_profile_funnel
from padron.sources.tables import read_table
from tests.test_both_censuses import OLDER, sheets


def test_ten_hectares_of_pasture_count_as_a_crop(spark):
    def row(pasture, wheat=None):
        return ["Juan", "P", "50", "H", None, "4", pasture, wheat, *[None] * 11]

    rows = [("old", i, row(*cells)) for i, cells in enumerate([("10",), ("9,5",), (None,), ("2", "1"), ("12 CC",)])]
    returns = DS.import_district_sheets(*sheets(spark, {"old": OLDER}, rows)).selectExpr("*", "CAST(NULL AS timestamp) AS loaded_at")
    for profile in (H.V1, H.V2):
        stages = {r.row_no: (r.last_stage, r.pasture) for r in H.holding_stages(returns, profile).collect()}
        assert stages == {0: (5, 10.0), 1: (4, 9.5), 2: (4, None), 3: (5, 2.0), 4: (5, 12 * 1.68)}
    assert {r.last_stage for r in H.holding_stages(returns, H.V3).where("row_no <> 3").collect()} == {4}
    funnel = {(r.profile, r.stage): r.rows for r in older_profile_funnel(DS.import_district_sheets(*sheets(spark, {"old": OLDER}, rows))).collect()}
    assert funnel == {(p, k): 3 if k == 5 else 5 for p in ("v1", "v2") for k in range(6)}


def test_second_profile_reports_add_up_its_holdings(spark, tables_small):
    returns = Q._returns(spark, tables_small)
    holdings = H.holding_stages(returns, H.V2).collect()
    want = defaultdict(Counter)
    for h in holdings:
        for stage in (4, 5):
            if h.last_stage >= stage:
                want[h.source, stage, h.size_class_id].update({h.tenure: 1, "holders": 1, "extent": h.extent or 0, "wheat": h.wheat or 0})
    got = Q.district_report_v2(spark, tables_small).collect()
    assert {(r.source, r.stage, r.size_class_id) for r in got} == set(want)
    for r in got:
        w = want[r.source, r.stage, r.size_class_id]
        assert (r.tenants, r.sharecroppers, r.owners, r.holders) == (w["A"], w["M"], w["P"], w["holders"])
        assert abs(r.extent - w["extent"]) < 1e-6 and abs(r.wheat - w["wheat"]) < 1e-6
    combined = {r.size_class_id: r for r in Q.combined_report_v2(spark, tables_small).collect()}
    for k, r in combined.items():
        assert r.holdings == sum(w["holders"] for (_, stage, c), w in want.items() if stage == 4 and c == k)


def test_profiles_side_by_side_equal_each_alone(spark, tables_small):
    rows = Q.profile_comparison(spark, tables_small).collect()
    for name, profile in H.PROFILES.items():
        stages = Counter(r.last_stage for r in H.holding_stages(Q._returns(spark, tables_small), profile).collect())
        funnel = {r.key: r.holdings for r in rows if r.profile == name and r.table == "funnel"}
        assert funnel == {k: sum(n for stage, n in stages.items() if stage >= k) for k in range(6)}
        assert sum(r.profile == name and r.table == "size" for r in rows) == 9


def test_shared_reading_gives_each_profile_its_own_totals(spark, tables_small, monkeypatch):
    raw = read_table(spark, tables_small, "holding_returns")
    want = {name: TB.funnel_report(TB.holding_totals(H.staged_returns(raw, profile))).collect() for name, profile in H.PROFILES.items()}
    readings, read = [], H.typed_returns
    monkeypatch.setattr(H, "typed_returns", lambda *args: readings.append(1) or read(*args))
    got = {name: TB.funnel_report(totals).collect() for name, totals in profiles._totals_by_profile(raw).items()}
    assert {n: sorted(r) for n, r in got.items()} == {n: sorted(r) for n, r in want.items()}
    assert want["v1"] != want["v2"] and len(readings) == 2
