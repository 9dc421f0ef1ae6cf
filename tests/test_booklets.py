"""Booklets transcribed twice against comparing every pair of booklets, on made-up rosters."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from padron.operators.booklets import _met, _tokens, booklets_transcribed_twice, common_in_order


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before = row[:]
        for j, y in enumerate(b, 1):
            row[j] = before[j - 1] + 1 if x == y else max(before[j], row[j - 1])
    return row[-1]


def test_common_lines_equal_the_full_table():
    rng = random.Random(1)
    for _ in range(300):
        a, b = ([rng.randrange(rng.choice([2, 5, 40])) for _ in range(rng.randint(0, 30))] for _ in "ab")
        assert common_in_order(np.array(a, int).tolist(), np.array(b, int).tolist()) == longest_common(a, b)


def test_pairs_equal_comparing_all_booklets(spark):
    rng = random.Random(2)
    maybe = lambda value: None if rng.random() < 0.05 else value
    person = lambda: (maybe(f"{rng.choice(['Ana', 'Juan', 'Luis'])} {rng.choice('abcdefgh')}"), maybe(rng.choice("12?")))
    booklets = {f"b{i:02d}": [person() for _ in range(rng.choice([15, 60, 120]))] for i in range(14)}
    for i in range(12):
        lines = booklets[rng.choice(list(booklets))]
        copy = [line if rng.random() < 0.9 else person() for line in lines if rng.random() < 0.85]
        booklets[f"{'az'[i % 2]}{i}"] = copy if i % 3 else rng.sample(copy, len(copy))
    booklets["part"] = booklets["b00"][:22]
    rows = [(s, n * 2, *line) for s, lines in booklets.items() for n, line in enumerate(lines)]
    rng.shuffle(rows)
    counting = {s: [line for line in lines if None not in line] for s, lines in booklets.items()}
    want = []
    for a, b in combinations(sorted(booklets), 2):
        common = longest_common(counting[a], counting[b])
        if common >= 20 and 2 * common >= min(len(counting[a]), len(counting[b])):
            want.append((a, b, len(counting[a]), len(counting[b]), common))
    found = booklets_transcribed_twice(spark.createDataFrame(rows, "source string, row_no bigint, name string, age string"))
    assert sorted(map(tuple, found.collect())) == want and len(want) > 5
    assert booklets_transcribed_twice(found.sparkSession.createDataFrame([], "source string, row_no bigint, name string, age string")).count() == 0


def test_single_shared_lines_bring_no_booklets_together(spark):
    # Made-up booklets: each pair shares one rare line, and only the last two are alike.
    lines = {b: [f"{min(a, b)} {max(a, b)}" for a in range(12) if a != b] + [f"only {b} {i}" for i in range(40)] for b in range(12)}
    lines[12] = lines[11][:30]
    counts = spark.createDataFrame([(f"b{b:02d}", line, 1) for b, held in lines.items() for line in held], "source string, line string, times bigint")
    assert [tuple(r) for r in _met(_tokens(counts)).collect()] == [("b12", "b11")]
