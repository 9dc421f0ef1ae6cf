"""The prefix trie against one built turn by turn, on small made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from padron.llm.conversations import NODE_COLUMNS, prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string"


def trie(conversations):
    """Every node of the trie with its figures, from whole sequences of turns."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves, saved = zip(*(below[c] for c in children[node])) if children[node] else ((1,), (0,))
        below[node] = sum(leaves), own + sum(saved)
    out = []
    for node, convs in members.items():
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(convs), len(node), parent, len(convs), len(children[node]), *below[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("seed,shard_turns", [(1, 10**9), (2, 150), (3, 25), (4, 60)])
def test_nodes_equal_a_plain_trie(spark, seed, shard_turns):
    rng = random.Random(seed)
    replies = [("user", "a"), ("user", "é" * 9), ("assistant", ""), ("", "a"), ("assistant", "c" * 40)]
    conversations = {}
    for conv in rng.sample(range(1000), 130):
        if conversations and rng.random() < 0.6:
            start = rng.choice(list(conversations.values()))
            start = start[: rng.randint(0, len(start))]
        else:
            start = []
        conversations[conv] = start + [rng.choice(replies[: rng.choice([1, 2, 5])]) for _ in range(rng.choice([0, 0, 1, 3, 50]))]
    same = [("user", "hello"), ("assistant", "hello back")]
    conversations |= {2000 + i: same for i in range(60)} | {3000: same * 60, 3001: same * 60, 3002: []}
    rows = [(c, i * 3, role or None, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    nodes = prefix_trie(spark.createDataFrame(rows, TURNS), ids, shard_turns)
    assert nodes.columns == list(NODE_COLUMNS)
    assert sorted(map(tuple, nodes.collect()), key=str) == trie(conversations)


def test_odd_rows(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie(none).count() == 0
    rows = [(None, 1, "user", "x"), (5, 2, "user", "b"), (5, None, None, None), (5, 2, "user", "b"), (6, 0, "", ""), (6, 1, "user", "b")]
    frame = spark.createDataFrame([(*r, "x") for r in rows], TURNS + ", path string")
    want = trie({5: [("", ""), ("user", "b"), ("user", "b")], 6: [("", ""), ("user", "b")]})
    assert sorted(map(tuple, prefix_trie(frame).collect()), key=str) == want
