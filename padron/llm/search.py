"""Ranked lexical search over whole corpora: the best documents for every query text.

``build_index`` turns the documents into index shards of bounded size, one row each, that hold
the postings of every term. ``search`` first adds up the corpus statistics over the shards and
then finds each query's best documents shard by shard.

Within a shard the queries' terms are paired. The documents that hold both terms of a pair form
its intersection list, made once for all queries, of which the highest and the k-th highest joint
impact are kept. A pair's bound, its highest joint impact or that of one of its terms alone, is below the
sum of the two terms' own bounds. Terms are read from the highest bound down; once the bounds of those left
cannot lift a new document among the best k, only documents already seen are looked up in them.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from padron.llm.batches import keep, map_columns, read_corpus, spark_schema
from padron.session import ship_to_workers

BEST = 10
SHARD_BYTES = 32_000_000
# Queries answered in one pass over the index; this bounds what the driver sends to the workers.
QUERIES_AT_ONCE = 1000
_NO_ID = np.iinfo(np.int64).max
# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased.
_FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()

_SHARD = pa.schema([("n_docs", pa.int64()), ("n_terms", pa.int64()), ("terms", pa.binary()), ("counts", pa.binary()), ("ids", pa.binary()), ("sizes", pa.binary()), ("docs", pa.binary()), ("hits", pa.binary())])
_STATISTICS = pa.schema([("n_docs", pa.int64()), ("n_terms", pa.int64()), ("counts", pa.list_(pa.int64()))])
_FOUND = pa.schema([("item", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, with repeats; none for a null text."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


def _packed(data: bytes | np.ndarray) -> bytes:
    data = bytes(data)
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpacked(data: pa.BinaryScalar) -> bytes:
    data = data.as_py()
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def _shard_of(ids: list, texts: list) -> tuple:
    """One index row: the shard's terms with their postings, term by term."""
    numbers: dict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    words = []
    for text in texts:
        terms = terms_of(text)
        words.append(np.fromiter(map(numbers.__getitem__, terms), np.int64, len(terms)))
    sizes = np.array([len(w) for w in words], np.int64)
    places = np.concatenate(words) * len(texts) + np.repeat(np.arange(len(texts)), sizes)
    postings, hits = np.unique(places, return_counts=True)
    terms, docs = np.divmod(postings, len(texts))
    counts = np.bincount(terms, minlength=len(numbers))
    ids = np.array([_NO_ID if i is None else i for i in ids], np.int64)
    parts = [b" ".join(numbers), counts.astype(np.int32), ids, sizes, docs.astype(np.int32), hits.astype(np.int32)]
    return (int((sizes > 0).sum()), int(sizes.sum()), *map(_packed, parts))


def _build(shard_bytes: int):
    def shard(ids: list, texts: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(_shard_of(ids, texts), _SHARD)], schema=_SHARD)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc, text in zip(*batch.columns):
                ids.append(doc.as_py())
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= shard_bytes:
                    yield shard(ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield shard(ids, texts)

    return run


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """An index over the whole texts of ``docs`` (``doc_id`` integer, ``text``), written to the shared folder.

    A null or empty text has no terms and is never found. Every row is a document of its own, also
    where ids repeat; a null id is kept. Other columns are ignored.
    """
    ship_to_workers(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text"))
    return keep(rows.mapInArrow(_build(shard_bytes), spark_schema(_SHARD)), "search_index")


def _count(wanted):
    """Per shard: its documents with a term, its terms with repeats, and in how many documents each wanted term is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n_docs, n_terms, terms, counts in zip(*batch.columns):
                held = dict(zip(_unpacked(terms).split(), np.frombuffer(_unpacked(counts), np.int32).tolist()))
                row = [[n_docs.as_py()], [n_terms.as_py()], [[held.get(t, 0) for t in wanted.value]]]
                yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(row, _STATISTICS)], schema=_STATISTICS)

    return run


class ShardSearch:
    """The queries' terms in one shard: impacts per document, and the intersection lists of their pairs."""

    def __init__(self, impacts: dict[bytes, tuple[np.ndarray, np.ndarray]], ids: np.ndarray, best: int) -> None:
        self.impacts, self.ids, self.best = impacts, ids, best
        self.pairs: dict[tuple[bytes, ...], tuple[int, int]] = {}

    def _kth(self, scores: np.ndarray) -> int:
        return int(np.partition(scores, -self.best)[-self.best]) if len(scores) >= self.best else 0

    def intersect(self, pairs: set[tuple[bytes, ...]]) -> None:
        """Keep each pair's bound and the score that ``best`` documents reach by the pair alone."""
        joint = np.zeros(len(self.ids), np.int64)
        for pair in pairs:
            lists = [self.impacts[t] for t in pair if t in self.impacts]
            bound, reached = max((int(s.max()) for _, s in lists), default=0), max((self._kth(s) for _, s in lists), default=0)
            if len(lists) == 2:
                (a, of_a), (b, of_b) = lists
                # Ones are added so that an impact of zero still marks the document.
                joint[a] = of_a + 1
                both = joint[b]
                both = (both - 1 + of_b)[both > 0]
                joint[a] = 0
                bound, reached = max(bound, int(both.max(initial=0))), max(reached, self._kth(both))
            self.pairs[pair] = bound, reached

    def find(self, pairs: list[tuple[bytes, ...]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the shard's best documents for one query, given as the pairs of its terms."""
        pairs = sorted((p for p in pairs if self.pairs[p][0] > 0), key=lambda p: -self.pairs[p][0])
        bounds = [self.pairs[p][0] for p in pairs]
        left = np.cumsum([0, *reversed(bounds)])[::-1].tolist()
        reached = max((self.pairs[p][1] for p in pairs), default=0)
        scores, at = np.zeros(len(self.ids), np.int64), 0
        while at < len(pairs) and left[at] >= reached:
            for term in pairs[at]:
                if term in self.impacts:
                    docs, impact = self.impacts[term]
                    scores[docs] += impact
            at += 1
            reached = max(reached, self._kth(scores))
        found = np.flatnonzero(scores)
        scores = scores[found]
        for rest in range(at, len(pairs)):
            possible = scores + left[rest] >= reached
            found, scores = found[possible], scores[possible]
            for term in pairs[rest]:
                if term in self.impacts and len(found):
                    docs, impact = self.impacts[term]
                    place = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                    scores += np.where(docs[place] == found, impact[place], 0)
            reached = max(reached, self._kth(scores))
        good = scores >= max(reached, 1)
        ids, scores = self.ids[found[good]], scores[good]
        order = np.lexsort([ids, -scores])[: self.best]
        return ids[order], scores[order]


def _find(sent, best: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, n_docs, n_terms = sent.value
        pairs = {p for _, query in queries for p in query}
        for batch in batches:
            for columns in zip(*batch.columns):
                terms, counts, ids, sizes, docs, hits = map(_unpacked, columns)
                counts, docs, hits = (np.frombuffer(a, np.int32) for a in (counts, docs, hits))
                ids, sizes = np.frombuffer(ids, np.int64), np.frombuffer(sizes, np.int64)
                length = 100 - 90 + 90 * sizes * n_docs // max(n_terms, 1)
                ends = np.cumsum(counts).tolist()
                impacts = {}
                for term, end, count in zip(terms.split(), ends, counts.tolist()):
                    if term in weights:
                        doc, tf = docs[end - count : end], hits[end - count : end].astype(np.int64)
                        impacts[term] = doc, weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[doc]))
                shard = ShardSearch(impacts, ids, best)
                shard.intersect(pairs)
                for item, query in queries:
                    found, scores = shard.find(query)
                    item = np.full(len(found), item)
                    found = pa.array(found, mask=found == _NO_ID)
                    yield pa.RecordBatch.from_arrays([pa.array(item), found, pa.array(scores)], schema=_FOUND)

    return run


def _pairs(terms: list[bytes], weights: dict[bytes, int]) -> list[tuple[bytes, ...]]:
    """The terms of a query in pairs of similar weight, for which a joint bound saves the most."""
    return list(batched(sorted(terms, key=lambda t: (-weights[t], t)), 2))


def _search_once(index: DataFrame, queries: list[list[bytes]], best: int) -> DataFrame:
    """``item, doc_id, score``: the best documents of every shard for queries numbered from 0."""
    context = index.sparkSession.sparkContext
    wanted = sorted({t for terms in queries for t in terms})
    per_shard = index.select("n_docs", "n_terms", "terms", "counts").mapInArrow(_count(context.broadcast(wanted)), spark_schema(_STATISTICS))
    per_shard = keep(per_shard, "search_statistics")
    n_docs, n_terms = per_shard.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    n_docs, n_terms = n_docs or 0, n_terms or 0
    held = dict(per_shard.select(F.posexplode("counts")).groupBy("pos").agg(F.sum("col")).collect())
    weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(i, 0) + 1))) for i, t in enumerate(wanted)}
    sent = context.broadcast(([(i, _pairs(terms, weights)) for i, terms in enumerate(queries)], weights, n_docs, n_terms))
    shards = index.select("terms", "counts", "ids", "sizes", "docs", "hits")
    return shards.mapInArrow(_find(sent, best), spark_schema(_FOUND))


def search(index: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` highest-scoring documents of the index for every item.

    An item (``item_id`` integer, ``text``) is searched by its distinct terms; rows with one id, null included,
    are one item with the terms of all their texts. Items without terms and those that no document scores
    above 0 for give no rows. Equal scores go by ascending document id, null last. The items are
    answered in blocks of ``QUERIES_AT_ONCE``, each in one pass over the index.
    """
    words = map_columns(
        items.select(F.col("item_id").cast("bigint"), F.col("text")),
        lambda ids, texts: list(zip(*((i, t.decode()) for i, text in zip(ids, texts) for t in set(terms_of(text))))) or [[], []],
        pa.schema([("item_id", pa.int64()), ("term", pa.string())]),
    )
    queries = words.groupBy("item_id").agg(F.sort_array(F.collect_set("term")).alias("terms"))
    found = [items.sparkSession.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")]
    for block in batched(queries.toLocalIterator(), QUERIES_AT_ONCE):
        ids = F.array(*[F.lit(q.item_id).cast("bigint") for q in block])
        hits = _search_once(index, [[t.encode() for t in q.terms] for q in block], best)
        found.append(hits.select(F.get(ids, F.col("item").cast("int")).alias("item_id"), "doc_id", "score"))
    first = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(first))
    return ranked.where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that answer each ``benchmark`` item best, over all ``documents``."""
    index = build_index(read_corpus(spark, tables_dir, "documents", "doc_id", "text"))
    return search(index, read_corpus(spark, tables_dir, "benchmark", "item_id", "text"))
