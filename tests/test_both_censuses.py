"""District workbooks and the queries over both censuses: reference SQL on the tables, and cases worked by hand."""

from __future__ import annotations

import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from padron import queries as Q
from padron.functions.names import plain_form
from padron.operators import both_censuses as BC
from padron.operators import both_censuses_sql as B
from padron.operators import district_sheets as DS
from padron.operators import district_sheets_sql as D
from tests.oracle import assert_same, duck

CASES = [
    ("import_district_sheets", D.IMPORT_DISTRICT_SHEETS_SQL),
    ("district_file_check", D.DISTRICT_FILE_CHECK_SQL),
    ("landholders_1895_1914", B.LANDHOLDERS_SQL),
    ("owner_name_variants", B.NAME_VARIANTS_SQL),
    ("district_panel_1895_1914", B.DISTRICT_PANEL_SQL),
    ("district_occupation_shift", B.OCCUPATION_SHIFT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, tables_medium, name, sql):
    got = getattr(Q, name)(spark, tables_medium)
    assert got.count() > 0
    assert_same(got, duck(tables_medium, sql), tol=1e-7)


def test_plain_form_equals_decomposing_character_by_character(spark):
    rng = random.Random(1)
    letters = "aZ ñÑéÉǘ̃\t\n ŁøİΩ中각ﬁÅÅ"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 12))) for _ in range(500)] + [None]

    def plain(text):
        marked = unicodedata.normalize("NFD", text.replace("각", "\0"))
        return " ".join("".join(c for c in marked if unicodedata.category(c)[0] != "M").lower().split()).replace("\0", "각")

    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", plain_form(F.col("t")).alias("p")).collect()
    assert [(r.t, r.p) for r in got if r.p != (None if r.t is None else plain(r.t))] == []


OLDER = ["Titular", "La explota el propietario", "Extensión", "medida", "Nacionalidad", "Personas", "Pastura", "Trigo", "Maíz", "Lino",
         "Cebada", "Alfalfa", "Arados", "Segar", "Rastrillos", "Trilladoras", "Vapor", "Agua", "Bombas"]
NEWER = ["C.", *OLDER[:4], *OLDER[7:]]


def sheets(spark, files, rows):
    return (
        spark.createDataFrame([(s, "Hoja1", h) for s, h in files.items()], "source string, sheet string, headers array<string>"),
        spark.createDataFrame(rows, "source string, row_no bigint, cells array<string>"),
    )


def test_layouts_follow_the_headers(spark):
    files = {
        "last": [*OLDER, "CUARTEL"], "none": OLDER, "twice": ["Cuartel", *OLDER, "cuartel"], "blank": ["Cuartel ", *OLDER],
        "newer": NEWER, "short": NEWER[:3], "wide": [*NEWER, "x"], "swapped": [NEWER[0], NEWER[1], NEWER[3], NEWER[2], *NEWER[4:]],
    }
    rows = [(s, 1, [f"{s}{i}" for i in range(21)]) for s in files] + [("newer", 2, []), ("unlisted", 1, ["a"])]
    got = {(r.source, r.row_no): r for r in DS.import_district_sheets(*sheets(spark, files, rows)).collect()}
    assert {k[0] for k in got} == {"last", "none", "twice", "newer", "short", "swapped"}
    assert (got["last", 1].ward, got["last", 1].holder, got["last", 1].pasture, got["last", 1].pumps) == ("last19", "last0", "last6", "last18")
    assert (got["none", 1].ward, got["none", 1].wheat) == (None, "none7")
    assert (got["twice", 1].ward, got["twice", 1].holder) == ("twice0", "twice1")
    assert (got["newer", 1].ward, got["newer", 1].wheat, got["newer", 1].pasture) == ("newer0", "newer5", None)
    # A cell beyond the headers is not read, nor one beyond the cells.
    assert (got["short", 1].tenure, got["short", 1].extent) == ("short2", None) and got["newer", 2].ward is None
    rejected = {r.source: r.reason for r in DS.rejected_sheets(sheets(spark, files, rows)[0]).collect()}
    assert rejected == {"blank": "20 columns fit neither layout", "wide": "18 columns fit neither layout"}
    checked = {r.source: r for r in DS.district_file_check(*sheets(spark, files, rows)).collect()}
    assert {s for s, r in checked.items() if r.in_place} == {"last", "none", "twice", "newer"}
    assert (checked["swapped"].tenure_position, checked["swapped"].extent_position, checked["newer"].sheet_rows) == (3, 2, 2)


def parcels(spark, rows):
    return spark.createDataFrame(rows, "district string, given_name string, surname string, hectares double, prop string, owner string")


def test_name_variants_equal_comparing_all_names(spark):
    rng = random.Random(2)
    names = sorted({"".join(rng.choice("ab ñ") for _ in range(rng.randint(2, 6))) for _ in range(250)})
    found = BC.name_variants(parcels(spark, [(f"D{i % 2}", "x", n, 2.0, "P", n) for i, n in enumerate(names)] + [("D0", None, "a", 2.0, "P", "a")]))

    def one_slip(a, b):
        if len(a) == len(b):
            at = [i for i in range(len(a)) if a[i] != b[i]]
            return len(at) == 1 or (len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]])
        a, b = sorted([a, b], key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    plain = [{"x " + " ".join(n.replace("ñ", "n").split()) for i, n in enumerate(names) if i % 2 == d and n.strip()} for d in (0, 1)]
    want = {(f"d{d}", a, b) for d in (0, 1) for a in plain[d] for b in plain[d] if a < b and one_slip(a, b)}
    got = [(r.district, r.name, r.variant) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 50


def test_names_meet_whatever_their_accents_case_and_blanks(spark):
    returns = spark.createDataFrame(
        [("san_josé.xlsx", 1, " MARÍA  Núñez", "10"), ("san_josé.xlsx", 2, "Maria Nunez", None), ("san_josé.xlsx", 3, None, "5"), ("otro.xlsx", 1, "maría núñez", "7")],
        "source string, row_no bigint, holder string, extent string",
    )
    for column in ("ward", "tenure", "unit", "wheat", "maize", "flax", "barley", "alfalfa", "ploughs", "reapers", "rakes",
                   "steam_threshers", "steam_engines", "water_engines", "pumps"):
        returns = returns.withColumn(column, F.lit(None).cast("string"))
    returns = returns.withColumn("loaded_at", F.lit(None).cast("timestamp"))
    land = parcels(spark, [("San Jose", "María", "NÚÑEZ ", 3.5, "P", "a"), ("SAN JOSÉ ", "maria", "nunez", 4.0, None, "b"), ("San Jose", "", "nunez", 9.0, "P", "c")])
    got = [tuple(r) for r in BC.landholders(returns, land).collect()]
    assert got == [("san jose", "maria nunez", 2, 10.0, 2, 7.5)]
