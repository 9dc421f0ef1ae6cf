"""Vector links, fingerprint groups and passage removal against brute force over small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from padron.llm import repeats
from padron.llm.components import connected_components
from padron.llm.repeats import MATCH_BYTES, remove_repeats
from padron.llm.simhash import BKTree, drop_near_duplicates, fingerprint, simhash_groups
from padron.llm.vectors import vector_links


def components(nodes, edges):
    """Smallest reachable node of every node."""
    near = {n: {n} for n in nodes}
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    out = {}
    for start in sorted(nodes):
        todo = [start]
        while todo:
            n = todo.pop()
            if n not in out:
                out[n] = start
                todo += near[n]
    return out


def test_components_match_a_search(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(40)] + [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    got = dict(connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    want = components({n for e in edges for n in e}, edges)
    assert got == {n: c for n, c in want.items() if any(n in e and e[0] != e[1] for e in edges)}


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(size=8) * 0.18).tolist(), "x") for i in range(150)]
    rows += [(200, rows[0][1], "copy"), (201, [2 * v for v in rows[1][1]], "longer")]
    odd = [None, [], [0.0] * 8, [math.nan] + [1.0] * 7, [math.inf] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0]]
    rows += [(300 + i, v, None) for i, v in enumerate(odd)]
    got = {r[0]: r[1:] for r in vector_links(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, n_links string")).collect()}
    unit = np.array([r[1] for r in rows[:152]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    edges = [(rows[i][0], rows[j][0]) for i, j in zip(*np.nonzero(linked)) if i != j]
    want = components([r[0] for r in rows], edges)
    assert len(edges) > 100
    for i, row in enumerate(rows):
        links = int(linked[i].sum()) - 1 if i < 152 else 0
        assert tuple(got[row[0]]) == (links, want[row[0]], want[row[0]] == row[0])


def test_tree_finds_all_within_radius():
    rng = random.Random(3)
    values = list({rng.getrandbits(12) for _ in range(400)})
    tree = BKTree()
    for v in values:
        tree.add(v)
    for q in range(0, 4096, 97):
        assert sorted(tree.within(q, 3)) == sorted(v for v in values if (v ^ q).bit_count() <= 3)


def test_fingerprint_groups_match_all_pairs(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    texts = [None, "", "  \n", "One", "one", "two words"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randint(30, 200))]
        texts += [" ".join(base), " ".join(base[:-1] + ["other"]), " ".join(base).upper()]
    rows = [(7 * i + 1, t) for i, t in enumerate(texts)] + [(8, "")]
    got = simhash_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    prints = [fingerprint(t) & (2**64 - 1) for _, t in rows]
    near = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    groups = components(range(len(rows)), near)
    least = {}
    for i, g in groups.items():
        least[g] = min(least.get(g, rows[i][0]), rows[i][0])
    want = sorted((rows[i][0], f"{prints[i]:016x}", least[groups[i]]) for i in range(len(rows)))
    assert sorted(map(tuple, got)) == want
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(least.values()))


def test_an_anchor_is_wide_by_its_segments_not_its_documents():
    rng = random.Random(6)
    # A phrase with other surroundings each time, all through two documents.
    texts = ["".join("the phrase that all lines of the log have in common " + "".join(rng.choices("abcdef", k=40)) for _ in range(400)) for _ in range(2)]
    docs = pa.table({"doc_id": [1, 2], "text": [t.encode() for t in texts]})
    key = (pa.scalar(0),)
    for most, wide in ((500, True), (2000, False)):
        answer = repeats._answer_anchors(most)(key, repeats._send_anchors(1)(key, docs))
        marks = np.frombuffer(answer["a"][0].as_py(), np.uint64) & np.uint64(255)
        assert bool(marks.any()) == wide


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 4000, "wide_anchor": 3}])
def test_removed_bytes_match_the_definition(spark, sizes):
    rng = random.Random(5)
    parts = ["".join(rng.choice("ab cdé") for _ in range(rng.randint(0, 260))) for _ in range(10)] + ["x" * 90]
    rows = []
    for i in range(90):
        text = "".join(rng.choice(parts)[rng.choice([0, 0, 17]) :] for _ in range(rng.randint(0, 4)))
        rows.append((rng.randrange(10_000) if i % 9 else 5, None if i % 17 == 0 else text))
    data = [(d, (t or "").encode()) for d, t in rows]
    first = {}
    for d, b in data:
        for i in range(len(b) - MATCH_BYTES + 1):
            run = b[i : i + MATCH_BYTES]
            first[run] = min(first.get(run, d), d)
    want = []
    for d, b in data:
        gone = set()
        for i in range(len(b) - MATCH_BYTES + 1):
            if first[b[i : i + MATCH_BYTES]] < d:
                gone.update(range(i, i + MATCH_BYTES))
        spans = sorted([i for i in gone if i - 1 not in gone] + [i + 1 for i in gone if i + 1 not in gone])
        kept = bytes(c for i, c in enumerate(b) if i not in gone)
        want.append((d, len(b), len(gone), spans, hashlib.sha256(kept).hexdigest()))
    found = remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"), **sizes)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_rows_with_equal_ids_give_one_answer_in_any_order(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choice("abc") for _ in range(rng.randint(40, 150))) for _ in range(12)]
    rows = [(i % 3 or None, texts[i % 12] + texts[i % 5]) for i in range(40)]
    answers = []
    for _ in range(2):
        rng.shuffle(rows)
        found = remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"))
        answers.append(sorted(map(tuple, found.collect()), key=str))
    assert answers[0] == answers[1]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert simhash_groups(docs).count() == 0
    assert remove_repeats(docs).count() == 0
    assert vector_links(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0
