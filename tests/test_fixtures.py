"""Small hand-traced cases for the cleaning, ownership and demography rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from padron.functions.classes import HOLDING_SIZES, OWNER_SIZES
from padron.functions.units import rule_value
from padron.operators import demography as DG
from padron.operators import holdings as H
from padron.operators import ownership as OW
from padron.operators import tabulate as TB
from padron.sources.tables import HOLDING_CELLS, HOLDING_RETURNS, PERSON_RETURNS, REGISTER_FILES, REGISTER_ROWS


def test_inline_unit_cells(spark):
    cases = {
        "3,5 h": 3.5, "2 CC": 3.36, "500 M": 0.5, "500 mt": 0.5, "500 MC": 0.5, "1 1/2": 0.5,
        "1/2 H": 2.0, "1/2 CC": 3.36, "1.234,5 H": 234.5, "1/2": None, "ilegible": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    got = {r["raw"]: r["v"] for r in df.select("raw", rule_value(F.col("raw")).alias("v")).collect()}
    for raw, want in cases.items():
        assert got[raw] == pytest.approx(want) if want is not None else got[raw] is None, raw


def test_size_class_edges(spark):
    df = spark.createDataFrame([(-1.0,), (None,), (0.0,), (10.0,), (10.01,), (1250.0,), (2500.0,), (2500.01,)], "a double")
    got = [r[0] for r in df.select(HOLDING_SIZES.class_id(F.col("a"))).collect()]
    assert got == [None, None, 1, 1, 2, 7, 8, 9]
    owners = spark.createDataFrame([(10.0,), (10.01,), (5000.0,), (5000.01,)], "a double")
    assert [r[0] for r in owners.select(OWNER_SIZES.class_id(F.col("a"))).collect()] == [1, 2, 7, 8]


def _returns(spark, rows):
    full = []
    for i, r in enumerate(rows):
        values = {c: None for c in ("ward", *HOLDING_CELLS)}
        values.update(r)
        full.append((values.pop("source", "d1"), i + 2, None, *[values[c] for c in ("ward", *HOLDING_CELLS)]))
    return spark.createDataFrame(full, HOLDING_RETURNS)


# Invented district returns for the test; each line exercises one cleaning rule.
HOLDINGS = [
    dict(holder="H1", tenure="propietario", extent="10", unit="H", wheat="1"),
    dict(holder="H2", tenure="arrendatario", extent="100", unit="CC", wheat="10"),
    dict(holder="H3", tenure="mediero", extent="5000", unit="M", wheat="500"),
    dict(holder="H4", tenure="Propietario", extent="20000", unit="MC", wheat="2 CC"),
    dict(holder="H5", tenure="a", extent="12,5", unit="cc", barley="10"),
    dict(holder=None, tenure="propietario", extent="50", unit="H"),
    dict(holder="H7", tenure="propietario", extent=None, unit="CC", wheat="10"),
    dict(holder="H8", tenure=None, extent="50", unit="H"),
    dict(holder="H9", tenure="propietario", extent="?", unit="H", wheat="1"),
    dict(holder="H10", tenure="propietario", extent="ilegible", unit="H", wheat="2"),
    dict(source="d2", holder="H11", tenure="arrendatario", extent="50", unit="H", wheat="5"),
    dict(ward="Cuartel 1"),
    dict(),
]


def test_holdings_default_profile(spark):
    raw = _returns(spark, HOLDINGS)
    stages = {r["row_no"]: r for r in H.holding_stages(raw).collect()}
    assert 10 not in stages and 14 not in stages  # the "?" extent and the wholly blank line
    # Expected (extent, wheat, last stage, class) by row number (line index + 2).
    expect = {
        2: (10, 1, 5, 1), 3: (168, 16.8, 5, 3), 4: (5, 0.5, 4, 1), 5: (2, 3.36, 5, 1),
        6: (12.5, None, 5, 2), 7: (50, None, 0, 2), 8: (None, 10, 1, None), 9: (50, None, 3, 2),
        11: (None, 2, 5, None), 12: (50, 5, 5, 2), 13: (None, None, 0, None),
    }
    for row_no, (extent, wheat, stage, klass) in expect.items():
        r = stages[row_no]
        assert (r["extent"], r["wheat"], r["last_stage"], r["size_class_id"]) == (
            pytest.approx(extent) if extent is not None else None,
            pytest.approx(wheat) if wheat is not None else None,
            stage,
            klass,
        ), row_no
    rejected = {r["row_no"]: r["reason"] for r in H.rejected_returns(raw).collect()}
    assert sorted(rejected.values()) == ["blank", "illegible"]
    totals = TB.holding_totals(H.staged_returns(raw))
    funnel = {(r["source"], r["stage"]): r["rows"] for r in TB.funnel_report(totals).collect()}
    assert [funnel[("d1", k)] for k in range(6)] == [10, 8, 7, 7, 6, 5]
    crosstab = {
        r["size_class_id"]: (r["tenants"], r["sharecroppers"], r["owners"])
        for r in TB.tenure_crosstab(totals, stages=(4,)).where("source = 'd1'").collect()
    }
    assert crosstab == {1: (0, 1, 2), 2: (1, 0, 0), 3: (1, 0, 0)}
    table = {r["size_class_id"]: r for r in TB.combined_size_table(TB.area_share(TB.class_table(totals, 4))).collect()}
    assert (table[1]["holdings"], table[1]["extent"]) == (3, pytest.approx(17))
    assert table[1]["mean_share_pct"] == pytest.approx(4.3038, abs=1e-4)
    assert table[2]["mean_share_pct"] == pytest.approx(53.1646, abs=1e-4)
    assert table[3]["mean_share_pct"] == pytest.approx(42.5316, abs=1e-4)
    assert sum(table[k]["holdings"] for k in range(4, 10)) == 0


def test_older_profiles_differ_as_documented(spark):
    raw = _returns(spark, [dict(holder="A", tenure="p", extent="12,5", unit="CC"), dict(holder="B", tenure="p", extent="?", unit="H")])
    v1 = {r["holder"]: r for r in H.clean_holdings(raw, H.V1).collect()}
    v2 = {r["holder"]: r for r in H.clean_holdings(raw, H.V2).collect()}
    v3 = {r["holder"]: r for r in H.clean_holdings(raw, H.V3).collect()}
    assert v1["A"]["extent"] == pytest.approx(12.5)  # a comma number is not scaled by the row unit
    assert v3["A"]["extent"] == pytest.approx(12.5 * 1.68)
    assert "B" in v1 and "B" not in v2 and "B" not in v3


def test_parcels(spark):
    files = spark.createDataFrame([("r1", "Hoja1", ["foto ", "N° registro", "partido", "Apellido", "Nombre", "Sup.", "prop"])], REGISTER_FILES)
    # Invented register parcels; one per ownership rule.
    parcels = [
        ("Paz", "Ana", "60000", "P"), ("Paz", "Ana", "50000", None), ("Gil", None, "100000", "P"),
        ("Rey", "Luis", "10050", "P"), ("Rey", "Luis", "900000", "E"), (None, None, "20000", "P"),
        (None, None, "30000", "P"), ("Sol", "Eva", "s/d", "P"), ("Luna", "Juan", "50000000", "P"),
    ]
    rows = spark.createDataFrame(
        [("r1", i, ["F-1", str(i), "d1", s, g, sup, p]) for i, (s, g, sup, p) in enumerate(parcels)], REGISTER_ROWS
    )
    totals = OW.owner_totals(OW.eligible_parcels(OW.bind_register_rows(files, rows)))
    assert {r["owner"]: r["hectares"] for r in totals.collect()} == {"Paz Ana": 11.0, "Gil -": 10.0, "- -": 5.0, "Luna Juan": 5000.0}
    report = {r["size_class_id"]: (r["owners"], r["hectares"]) for r in OW.ownership_report(totals).collect()}
    assert report == {1: (2, 15.0), 2: (1, 11.0), 7: (1, 5000.0)}


def test_persons(spark):
    # Invented persons for the test.
    people = [
        ("d1", "Rural", "Agricultor", "Italia", "40", "si", "no", "Varón"),
        ("d1", "Rural", None, "Argentina", "13", "si", "si", "Mujer"),
        ("d1", "Rural", "Peón", "Argentina", "10", None, "no", "Varón"),
        ("d1", "Rural", "chacarero", "Italia", "14", "no", "no", "Varón"),
        ("d1", "Urbana", "agricultor", "España", "8", "si", "si", "Mujer"),
        ("d2", "Rural", "estanciero", "España", "50", "si", "no", "Varón"),
        (None, "Rural", "agricultor", "Italia", "30", "si", "no", "Varón"),
    ]
    persons = spark.createDataFrame([("p.xlsx", i, *p) for i, p in enumerate(people)], PERSON_RETURNS)
    rural = DG.rural_persons(persons)
    minors = {r["district"]: r for r in DG.minor_indicators(rural).collect()}
    assert (minors["d1"]["literate_share"], minors["d1"]["school_share"], minors["d1"]["occupation_share"]) == (0.5, 0.5, 0.5)
    assert (minors["d1"]["minors"], minors["d1"]["girls"], minors["d1"]["boys"]) == (2, 1, 1)
    assert minors["d2"]["minors"] == 0 and minors["d2"]["literate_share"] is None
    farmers = {(r["district"], r["birthplace"]): r["persons"] for r in DG.farmer_origins(rural).collect()}
    assert farmers == {("d1", "Italia"): 2, ("d2", "España"): 1}
    report = DG.demography_report(DG.district_counts(rural))
    births = {r["value"]: r["persons"] for r in report.where("table = 'birthplace'").collect()}
    assert births == {"Argentina": 2, "España": 1, "Italia": 2}


def test_profile_differences(spark):
    """One line per documented difference between the three cleaning profiles."""
    x = next(v for v in range(1, 10000) if v * 0.001 != v / 1000)
    # Invented returns for the test.
    lines = [
        dict(),  # wholly blank
        dict(holder="q4", tenure="p", extent="10", unit="H", wheat="?"),  # '?' in the first crop
        dict(holder="q18", tenure="p", extent="10", unit="H", pumps="?"),  # '?' in the last column
        dict(holder="cc", tenure="p", extent="10", unit="CC", wheat="10", barley="10"),  # row unit scaling
        dict(holder="noext", tenure="p", extent=None, unit="CC", wheat="10", barley="10"),  # unit without extent
        dict(holder="rule", tenure="p", extent="2 CC", unit="H"),  # inline unit in the extent
        dict(holder="metres", tenure="p", extent=str(x), unit="M"),  # multiply or divide
        dict(holder="wheat", tenure="p", extent="10", unit="H", wheat="5"),  # crop tests
        dict(holder="ploughs", tenure="p", extent="500", unit="H", ploughs="5"),
    ]
    raw = _returns(spark, lines)
    out = {}
    for name, profile in H.PROFILES.items():
        rows = H.holding_stages(raw, profile).collect()
        out[name] = {r["holder"]: r for r in rows}
        out[name]["_count"] = len(rows)
    assert out["v3"]["_count"] == 6 and out["v2"]["_count"] == 8 and out["v1"]["_count"] == 9
    assert "q4" in out["v1"] and "q4" not in out["v2"] and "q4" not in out["v3"]
    assert "q18" in out["v1"] and "q18" in out["v2"] and "q18" not in out["v3"]
    assert out["v3"]["cc"]["wheat"] == pytest.approx(16.8) and out["v1"]["cc"]["wheat"] == pytest.approx(16.8)
    assert out["v1"]["cc"]["barley"] == pytest.approx(16.8) and out["v3"]["cc"]["barley"] == pytest.approx(16.8)
    assert out["v3"]["noext"]["unit"] == "CC" and out["v3"]["noext"]["barley"] == pytest.approx(10)
    assert out["v1"]["noext"]["unit"] == "H" and out["v1"]["noext"]["barley"] == pytest.approx(16.8)
    assert out["v3"]["rule"]["extent"] == pytest.approx(3.36) and out["v1"]["rule"]["extent"] is None
    assert out["v3"]["metres"]["extent"] == x * 0.001 and out["v1"]["metres"]["extent"] == x / 1000
    assert {out[name]["wheat"]["last_stage"] for name in H.PROFILES} == {5}
    assert {out[name]["ploughs"]["last_stage"] for name in H.PROFILES} == {4}
