"""Near-duplicate texts by SimHash fingerprints, searched with BK-trees.

A text's fingerprint has a bit set when more than half of its word-shingle hashes
have it set. Fingerprints that differ in few bits are linked, and linked texts form
a group. Candidates meet in shards: with fingerprints cut into ``max_bits + 2``
pieces, two fingerprints that differ in at most ``max_bits`` bits agree on at least
two pieces, so every such pair shares one shard keyed by a pair of pieces. Inside a
shard a BK-tree, built where the shard's rows are, answers which earlier
fingerprints lie within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.llm.batches import map_columns, read_corpus
from padron.llm.components import connected_components
from padron.session import materialize, ship_to_workers

SHINGLE_WORDS = 3
MAX_BITS = 3
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text; 0 for a text without words."""
    # bytes.split() separates at the ASCII blanks 0x20 and 0x09 to 0x0D only.
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start : start + 65536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.int64)[0])


class BKTree:
    """Fingerprints under a root; a child's edge is its Hamming distance to the parent."""

    def __init__(self) -> None:
        self._root: int | None = None
        self._children: dict[int, dict[int, int]] = {}

    def add(self, value: int) -> None:
        """Insert a fingerprint not yet in the tree."""
        self._children[value] = {}
        if self._root is None:
            self._root = value
            return
        node = self._root
        while True:
            edges = self._children[node]
            distance = (node ^ value).bit_count()
            if distance not in edges:
                edges[distance] = value
                return
            node = edges[distance]

    def within(self, value: int, radius: int) -> list[int]:
        """All fingerprints at most ``radius`` bits from ``value``."""
        found, todo = [], [] if self._root is None else [self._root]
        while todo:
            node = todo.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            edges = self._children[node]
            # By the triangle inequality only these edges can lead to a match.
            for d in range(distance - radius, distance + radius + 1):
                if d in edges:
                    todo.append(edges[d])
        return found


def _pieces(max_bits: int) -> list[int]:
    """Bit masks of ``max_bits + 2`` nearly equal pieces of 64 bits."""
    n = max_bits + 2
    cuts = [round(64 * i / n) for i in range(n + 1)]
    return [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _shard_edges(radius: int):
    """Edges among the fingerprints of each shard, from rows sorted by shard.

    A fingerprint is linked to each group already found near it once, so a shard of
    many close fingerprints yields no more edges than it has rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tree, group = None, BKTree(), {}

        def top(x: int) -> int:
            while group[x] != x:
                group[x] = group[group[x]]
                x = group[x]
            return x

        for batch in batches:
            a, b = [], []
            for key, piece, value in zip(*(c.to_pylist() for c in batch.columns)):
                if (key, piece) != shard:
                    shard, tree, group = (key, piece), BKTree(), {}
                unsigned = value & 0xFFFFFFFFFFFFFFFF
                group[unsigned] = unsigned
                for near in tree.within(unsigned, radius):
                    near = top(near)
                    if near != top(unsigned):
                        group[near] = top(unsigned)
                        a.append(value)
                        b.append(near - (1 << 64) if near >> 63 else near)
                tree.add(unsigned)
            yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def link_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``a, b`` that connect the distinct ``fingerprint`` values within ``max_bits`` bits.

    They connect exactly the groups that all such pairs would connect.
    """
    ship_to_workers(fingerprints.sparkSession)
    keys = [
        F.struct(F.lit(i).alias("shard"), F.col("fingerprint").bitwiseAND(F.lit(_signed(x | y))).alias("piece"))
        for i, (x, y) in enumerate(combinations(_pieces(max_bits), 2))
    ]
    return (
        fingerprints.select("fingerprint", F.explode(F.array(*keys)).alias("k"))
        .select("k.shard", "k.piece", "fingerprint")
        .repartition("shard", "piece")
        .sortWithinPartitions("shard", "piece", "fingerprint")
        .mapInArrow(_shard_edges(max_bits), "a bigint, b bigint")
    )


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    ``fingerprint`` is written as 16 hexadecimal digits. ``component_id`` is the smallest
    ``doc_id`` reachable over links, the row's own included. Null and blank texts have
    the fingerprint zero and link like any other. Repeated rows are kept, each with the
    same group; a null ``doc_id`` never names a group unless it is alone in it. Other
    columns are ignored; an empty table gives an empty result.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])
    prints = materialize(
        map_columns(
            docs.select(F.col("doc_id").cast("bigint"), "text"),
            lambda ids, texts: [ids, [fingerprint(t, shingle_words) for t in texts]],
            schema,
        )
    )
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(link_fingerprints(first.select("fingerprint"), max_bits))
    named = first.join(groups, first["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest ``doc_id``.

    Repeated rows become one. A row with a null ``doc_id`` cannot be told from others like it and stays.
    """
    groups = simhash_groups(docs)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def document_fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return simhash_groups(read_corpus(spark, tables_dir, "documents", "doc_id", "text"))
