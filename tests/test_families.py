"""Family reconstruction against a sequential model, plus the hand-traced roster."""

from __future__ import annotations

from collections import defaultdict

from padron import queries as Q
from padron.operators import families as FM
from tests.family_model import family_labels


def _model_labels(rows):
    by_source = defaultdict(list)
    for r in rows:
        by_source[r["source"]].append(r)
    out = {}
    for source, rs in by_source.items():
        rs.sort(key=lambda r: r["row_no"])
        for r, lab in zip(rs, family_labels(rs)):
            out[(source, r["row_no"])] = lab
    return out


def test_labels_match_sequential_model(spark, tables_medium):
    lines = spark.read.parquet(f"{tables_medium}/roster_lines.parquet")
    want = _model_labels([r.asDict() for r in lines.collect()])
    got = {(r["source"], r["row_no"]): r["family"] for r in Q.family_labels(spark, tables_medium).collect()}
    assert got == want


# Invented roster for the test; rows with the rule each one exercises.
ROSTER = [
    (0, "Juan Paz", "40", None, "Male", "Married"),
    (1, "Ana Gil", "35", "3", "Female", "Married"),
    (2, "Luis Paz", "12", None, "Male", "Single"),
    (3, "Rosa Paz", "9", None, "Female", "Single"),
    (4, "Pedro Paz", "60", None, "Male", "Single"),
    (5, "Tomas Paz", "5", None, "Male", "Single"),
    (6, "Jose Rey", "30", None, "Male", "Married"),
    (7, "Eva Sol", "25", "0", "Female", "Married"),
    (8, "Mario Luna", "50", None, "Male", "Single"),
    (9, "Julia Mar", "45", "2", "Female", "Single"),
    (10, "Clara Luna", "20", "1", "Female", "Single"),
    (11, "Pablo Luna", None, None, "Male", "Single"),
    (12, "Hugo Luna", "2", None, "Male", "Single"),
    (13, "Raul Paz", "70", None, "Male", "Married"),
    (14, "Marta Paz", "65", "4", "Female", "Married"),
    (15, "Irene Paz", "22", "1", "Female", "Single"),
    (16, "Dario Paz", "3", None, "Male", "Single"),
    (17, "Carlos Paz", "30", None, "Male", "Single"),
]
EXPECTED = ["Paz", "Paz", "Paz", "Paz", "", "", "Rey", "", "Luna", "Luna", "Luna", "", "", "Paz", "Paz", "Paz", "Paz", "Paz"]


def test_hand_traced_roster(spark):
    lines = spark.createDataFrame(
        [("b1", n, name, age, ch, sex, ms) for n, name, age, ch, sex, ms in ROSTER],
        "source string, row_no long, name string, age string, children string, sex string, marital_status string",
    )
    _, runs, pairs, labels = FM.reconstruct(lines)
    got = [r["family"] for r in labels.orderBy("row_no").collect()]
    assert got == EXPECTED
    report = {r["family"]: (r["persons"], r["aged"], round(r["mean_age"], 4)) for r in FM.family_report(labels).collect()}
    assert report == {"Paz": (9, 9, 31.7778), "Luna": (3, 3, 38.3333), "Rey": (1, 1, 30.0), "": (5, 4, 23.0)}
    lengths = {r["anchor_row_no"]: r["run_length"] for r in runs.collect()}
    assert lengths == {1: 2, 7: 0, 9: 1, 10: 0, 14: 3, 15: 1}
    assert pairs.count() == sum(lengths.values())


def test_block_edges_do_not_change_labels(spark):
    lines = spark.createDataFrame(
        [("b1", n, name, age, ch, sex, ms) for n, name, age, ch, sex, ms in ROSTER],
        "source string, row_no long, name string, age string, children string, sex string, marital_status string",
    )
    for block in (1, 2, 3, 5):
        _, runs, _, labels = FM.reconstruct(lines, block=block)
        assert [r["family"] for r in labels.orderBy("row_no").collect()] == EXPECTED, block
        assert {r["anchor_row_no"]: r["run_length"] for r in runs.collect()} == {1: 2, 7: 0, 9: 1, 10: 0, 14: 3, 15: 1}


def test_small_blocks_match_model_on_medium_rosters(spark, tables_medium):
    lines = spark.read.parquet(f"{tables_medium}/roster_lines.parquet")
    want = _model_labels([r.asDict() for r in lines.collect()])
    got = {(r["source"], r["row_no"]): r["family"] for r in FM.reconstruct(lines, block=7)[3].collect()}
    assert got == want


def _random_rosters(seed: int, rosters: int):
    """Rosters made up for the test: few surnames, gaps in row numbers, nulls and odd values."""
    import random

    rnd = random.Random(seed)
    surnames = ["Paz", "Gil", "Rey", "Sol"]
    rows = []
    for b in range(rosters):
        row_no = rnd.randint(0, 5)
        for _ in range(rnd.randint(1, 25)):
            row_no += rnd.choice([1, 1, 1, 2, 7])
            name = rnd.choice([None, "  ", f"Ana {rnd.choice(surnames)}", f"J. Juan {rnd.choice(surnames)} ", rnd.choice(surnames)])
            age = rnd.choice([None, "?", "7 años", str(rnd.randint(0, 80)), f"{rnd.randint(0, 80)}.5"])
            children = rnd.choice([None, None, "0", "2"])
            sex = rnd.choice(["Male", "Female", "female", None])
            status = rnd.choice(["Married", "Single", "Widowed", None])
            rows.append((f"b{b:03d}", row_no, name, age, children, sex, status))
    return rows


def test_random_rosters_match_model(spark):
    rows = _random_rosters(11, 300)
    lines = spark.createDataFrame(
        rows, "source string, row_no long, name string, age string, children string, sex string, marital_status string"
    )
    keys = ["source", "row_no", "name", "age", "children", "sex", "marital_status"]
    want = _model_labels([dict(zip(keys, r)) for r in rows])
    for block in (3, 1 << 14):
        got = {(r["source"], r["row_no"]): r["family"] for r in FM.reconstruct(lines, block=block)[3].collect()}
        assert got == want, block
