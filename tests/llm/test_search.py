"""Ranked search against scoring every document, on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from padron.llm import search as S

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def every_score(docs, items, best):
    """Each item's best documents by the scoring formula, without an index."""
    counted = [(doc, Counter(terms(text))) for doc, text in docs]
    n_docs = sum(1 for _, c in counted if c)
    total = sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counted:
            m = 10 + (90 * c.total() * n_docs) // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                for t in set(terms(text)) if c[t]
            )
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("seed,shard_bytes", [(1, 10**9), (2, 3000), (3, 400)])
def test_best_documents_equal_scoring_all(spark, monkeypatch, seed, shard_bytes):
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in "abcdeé中" for b in "xyz0"]
    text = lambda n: " ".join(rng.choice(words[: rng.choice([3, 10, 28])]) for _ in range(n))
    docs = [(i, text(rng.choice([1, 5, 40, 200]))) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, "...\n"), (1003, docs[3][1]), (1004, docs[3][1]), (1005, "Ax AX_ax-É \x7f²")]
    items = [(i, text(rng.choice([1, 4, 30]))) for i in range(25)] + [(90, None), (91, "unheard"), (92, "AX É ²")]
    frame = spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id bigint, text string, score int").repartition(2)
    monkeypatch.setattr(S, "QUERIES_AT_ONCE", 20)
    found = S.search(S.build_index(frame, shard_bytes), spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted(map(tuple, found.collect())) == every_score(docs, items, S.BEST)


def test_shard_search_skips_without_losing_a_document():
    rng = random.Random(5)
    docs = [(i, " ".join(rng.choice("abcdefghij") for _ in range(rng.randint(1, 30)))) for i in range(400)]
    impacts = {}
    for t in "abcdefghij":
        holding = [i for i, text in docs if t in text]
        impacts[t.encode()] = np.array(holding), np.array([rng.randint(0, 50) for _ in holding])
    shard = S.ShardSearch(impacts, np.arange(400), 7)
    for _ in range(50):
        chosen = [t.encode() for t in rng.sample("abcdefghijz", rng.randint(1, 9))]
        pairs = S._pairs(chosen, {t: rng.randint(1, 9) for t in chosen})
        shard.intersect(set(pairs))
        ids, scores = shard.find(pairs)
        total = np.zeros(400, int)
        for t in chosen:
            if t in impacts:
                total[impacts[t][0]] += impacts[t][1]
        order = np.lexsort([np.arange(400), -total])[:7]
        assert ids.tolist() == order[total[order] > 0].tolist() and scores.tolist() == total[ids].tolist()


def test_empty_tables_and_repeated_items(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a b"), (1, "c"), (None, "a"), (None, "a")], "item_id bigint, text string")
    assert S.search(S.build_index(none), items).count() == 0
    docs = spark.createDataFrame([(5, "a"), (5, "a"), (None, "c"), (6, "x y z"), (7, "x y z")], "doc_id bigint, text string")
    index = S.build_index(docs)
    assert S.search(index, items.limit(0)).count() == 0
    got = {(r.item_id, r.rank): r.doc_id for r in S.search(index, items).collect()}
    assert got == {(1, 1): None, (1, 2): 5, (1, 3): 5, (None, 1): 5, (None, 2): 5}
