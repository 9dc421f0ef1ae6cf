"""Removing passages that an earlier document already holds, with run-length text indexes.

A byte goes if it lies in any run of ``MATCH_BYTES`` bytes that also starts in a document with
a smaller id. Matching texts are brought together by content: every such run has one
smallest hash among the 20-byte strings inside it, its anchor, so equal runs have equal
anchors wherever they stand. Neighbouring runs with one anchor form a segment, and segments whose
anchor occurs in one document only need no look.

The other segments meet by anchor. Each shard builds a run-length Burrows-Wheeler
transform of its distinct segments, splits its runs where the next ``MATCH_BYTES`` bytes change and samples
at each run the smallest document that holds them. Streaming the segments backwards
through the index then gives, byte by byte, the first document of every long match.

Documents are handled in blocks of bounded size. A block sends an anchor or a segment once, however many
of its documents hold it, so a passage that most documents share costs a shard
no more than one entry per block.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.llm.batches import read_corpus, spark_schema
from padron.session import ship_to_workers

MATCH_BYTES = 50
ANCHOR_BYTES = 20
BLOCK_BYTES = 16_000_000
SHARDS_PER_BLOCK = 4
# Anchors with more segments than this are split into single runs of MATCH_BYTES bytes, each its own anchor.
WIDE_ANCHOR = 200_000
# An index takes about a hundred bytes of memory for each of its text, so a shard builds one after the other.
INDEX_BYTES = 1_000_000
_CHUNK = 1 << 18
_SEGMENTS_AT_ONCE = 1 << 16
_COUNT_BITS = np.uint64(8)
_MIX = [np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]
_NO_DOCUMENT = np.iinfo(np.int64).max

_SENT = pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("anchors", pa.binary()), ("texts", pa.binary()), ("sizes", pa.binary()), ("docs", pa.binary())])
_ANSWER = pa.schema([("block", pa.int64()), ("shard", pa.int64()), ("kind", pa.int64()), ("a", pa.binary()), ("b", pa.binary()), ("c", pa.binary())])
_RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("spans", pa.list_(pa.int64())), ("kept_sha256", pa.string())])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * _MIX[1]
    return x ^ (x >> np.uint64(32))


def _packed(data: np.ndarray, size: int) -> np.ndarray:
    """Each run of ``size`` (4 or 8) bytes as one number."""
    x = data.astype(np.uint64)
    width = 1
    while width < size:
        x = x[:-width] | (x[width:] << np.uint64(8 * width))
        width *= 2
    return x


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    four = _packed(data, 4)
    eight = four[:-4] | (four[4:] << np.uint64(32))
    n = len(data) - ANCHOR_BYTES + 1
    return _mixed(eight[:n] * _MIX[0] ^ (eight[8 : 8 + n] + _MIX[0]) * _MIX[1] ^ (four[16 : 16 + n] + _MIX[1]) * _MIX[2])


class Block:
    """The documents of one block in order of id, then text, and the segments of their text."""

    def __init__(self, table: pa.Table) -> None:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = table["doc_id"].to_numpy()
        texts = [t.as_buffer() for t in table["text"].combine_chunks()] if len(table) else []
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        parts = [self._segments(at) for at in range(0, len(self.data) - MATCH_BYTES + 1, _CHUNK)]
        empty = (np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
        self.anchors, self.starts, self.runs = (np.concatenate(c) for c in zip(empty, *parts))
        self.docs = np.searchsorted(self.ends, self.starts, "right")

    def _segments(self, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, start and number of runs of each segment that starts in one chunk of the text."""
        data = self.data[at : at + _CHUNK + MATCH_BYTES - 1]
        hashes = _anchor_hashes(data)
        # The high half decides and the place breaks ties, to the left.
        least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
        n = len(data) - MATCH_BYTES + 1
        width, wanted = 1, MATCH_BYTES - ANCHOR_BYTES + 1
        while width * 2 <= wanted:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:n], least[wanted - width : wanted - width + n])
        place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        # Runs that cross the end of a document belong to none.
        inside = np.ones(n + 1, np.int8)
        inside[n] = 0
        for end in self.ends[np.searchsorted(self.ends, at, "right") : np.searchsorted(self.ends, at + n + MATCH_BYTES, "right")] - at:
            inside[max(0, end - MATCH_BYTES + 1) : min(n, end)] = 0
        place = np.where(inside[:n] == 1, place, -1)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        runs = np.diff(np.concatenate([first, [n]]))
        good = place[first] >= 0
        first, runs = first[good], runs[good]
        return hashes[place[first]], first + at, runs

    def split(self, chosen: np.ndarray, wide: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The chosen segments, those with a wide anchor split into single runs."""
        plain = chosen & ~wide
        many = np.flatnonzero(chosen & wide)
        runs = self.runs[many]
        inner = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
        starts = np.repeat(self.starts[many], runs) + inner
        single = np.array([_text_hash(self.data[s : s + MATCH_BYTES].tobytes()) for s in starts.tolist()], np.uint64)
        return (
            np.concatenate([self.anchors[plain], single]),
            np.concatenate([self.starts[plain], starts]),
            np.concatenate([self.runs[plain], np.ones(len(starts), np.int64)]),
            np.concatenate([self.docs[plain], np.repeat(self.docs[many], runs)]),
        )


def _text_hash(text: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little")


def _keys(anchors: np.ndarray) -> np.ndarray:
    return anchors >> _COUNT_BITS


def _send_anchors(shards: int):
    """One row per shard: the block's anchors, the low bits holding how many documents have each, up to 255.

    ``sizes`` holds how many segments have each anchor, also where they all stand in one document.
    """

    def run(key: tuple, table: pa.Table) -> pa.Table:
        block = Block(table)
        order = np.lexsort([block.docs, _keys(block.anchors)])
        keys, docs = _keys(block.anchors)[order], block.docs[order]
        new_key = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, bool)
        new_doc = new_key | np.concatenate([[True], docs[1:] != docs[:-1]]) if len(keys) else new_key
        first = np.flatnonzero(new_key)
        counts = np.add.reduceat(new_doc.astype(np.int64), first) if len(first) else first
        packed = (keys[first] << _COUNT_BITS) | np.minimum(counts, 255).astype(np.uint64)
        shard = (keys[first] % np.uint64(shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        segments = np.diff(np.concatenate([first, [len(keys)]])).astype(np.int32)[order]
        packed, cuts = packed[order], np.searchsorted(shard[order], np.arange(shards + 1))
        used = np.flatnonzero(np.diff(cuts)).tolist()
        none = [None] * len(used)
        part = lambda values: [values[cuts[s] : cuts[s + 1]].tobytes() for s in used]
        rows = [used, [key[0].as_py()] * len(used), part(packed), none, part(segments), none]
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(rows, _SENT)], schema=_SENT)

    return run


def _answer_anchors(wide_anchor: int):
    """Tell every block which of its anchors occur in several documents, and which are wide."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(a.as_buffer(), np.uint64) for a in table["anchors"]]
        every = np.concatenate(sent)
        keys, which = np.unique(_keys(every), return_inverse=True)
        counts = np.bincount(which, (every & np.uint64(255)).astype(np.int64))
        segments = np.bincount(which, np.concatenate([np.frombuffer(s.as_buffer(), np.int32) for s in table["sizes"]]))
        marked = np.where(segments > wide_anchor, 1, 0).astype(np.uint64) | (keys << _COUNT_BITS)
        answers, at = [], 0
        for anchors in sent:
            mine = which[at : at + len(anchors)]
            answers.append(marked[mine[counts[mine] > 1]].tobytes())
            at += len(anchors)
        n = len(sent)
        rows = [table["block"].to_pylist(), [key[0].as_py()] * n, [0] * n, answers, [None] * n, [None] * n]
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(rows, _ANSWER)], schema=_ANSWER)

    return run


def _shared_segments(block: Block, answers: pa.Table, shards: int):
    """The block's segments with shared anchors, and the distinct texts among them by shard.

    The order of the texts depends on the block and its answers alone, so that later answers can refer to it.
    """
    known = [np.frombuffer(a.as_buffer(), np.uint64) for a, k in zip(answers["a"], answers["kind"].to_pylist()) if k == 0]
    known = np.sort(np.concatenate([np.empty(0, np.uint64), *known]))
    at = np.searchsorted(_keys(known), _keys(block.anchors))
    at = np.minimum(at, max(len(known) - 1, 0))
    chosen = _keys(known)[at] == _keys(block.anchors) if len(known) else np.zeros(len(block.anchors), bool)
    wide = chosen & ((known[at] & np.uint64(255)) == 1) if len(known) else chosen
    anchors, starts, runs, docs = block.split(chosen, wide)
    order = np.argsort(docs, kind="stable")
    anchors, starts, runs, docs = anchors[order], starts[order], runs[order], docs[order]
    data = block.data.tobytes()
    numbers: dict[bytes, int] = {}
    text_of = np.array(
        [numbers.setdefault(data[s : s + r], len(numbers)) for s, r in zip(starts.tolist(), (runs + MATCH_BYTES - 1).tolist())], np.int64
    )
    _, first = np.unique(text_of, return_index=True)
    shard = (_keys(anchors[first]) % np.uint64(shards)).astype(np.int64)
    return starts, runs, docs, text_of, list(numbers), anchors[first], block.ids[docs[first]], shard


def _send_segments(shards: int):
    def run(key: tuple, docs: pa.Table, answers: pa.Table) -> pa.Table:
        _, _, _, _, texts, anchors, ids, shard = _shared_segments(Block(docs), answers, shards)
        rows = []
        for s in np.unique(shard).tolist():
            mine = np.flatnonzero(shard == s)
            part = [texts[i] for i in mine.tolist()]
            sizes = np.array([len(t) for t in part], np.int32)
            rows.append((s, key[0].as_py(), anchors[mine].tobytes(), pa.compress(b"".join(part), "zstd", asbytes=True), sizes.tobytes(), ids[mine].tobytes()))
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(list(zip(*rows)) or [[]] * len(_SENT), _SENT)], schema=_SENT)

    return run


class RunLengthIndex:
    """A run-length Burrows-Wheeler transform of texts, each with the first document that holds it."""

    def __init__(self, texts: list[bytes], docs: np.ndarray) -> None:
        # Byte values move up by one, which UTF-8 leaves room for; 0 ends every text, and equal
        # endings keep the order of the texts.
        sizes = np.array([len(t) + 1 for t in texts])
        ends = np.cumsum(sizes) - 1
        data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8) + np.uint8(1)
        data[ends] = 0
        n = len(data)
        left = np.repeat(ends, sizes) - np.arange(n)
        padded = np.concatenate([data, np.zeros(7, np.uint8)])
        # Eight bytes at once, with zeros after the end of the text; then runs of twice the width each time.
        eight = np.zeros(n, np.uint64)
        for i in range(8):
            eight |= np.where(left >= i, padded[i : i + n], 0).astype(np.uint64) << np.uint64(56 - 8 * i)
        _, rank = np.unique(eight, return_inverse=True)
        width, match = 8, None
        while width < int(sizes.max()):
            if width * 2 > MATCH_BYTES:
                # Two overlapping runs of this width make up the next MATCH_BYTES bytes.
                match = match or (rank, np.concatenate([rank[MATCH_BYTES - width :], np.zeros(MATCH_BYTES - width, np.int64)]))
            following = np.where(left >= width, np.concatenate([rank[width:], np.zeros(width, np.int64)])[:n], -1)
            _, rank = np.unique(rank * (n + 1) + following + 1, return_inverse=True)
            width *= 2
        suffixes = np.argsort(rank, kind="stable")
        before = data[suffixes - 1]
        before[suffixes == 0] = 0
        long_enough = left[suffixes] >= MATCH_BYTES
        a, b = (m[suffixes] for m in match)
        change = np.ones(n, bool)
        change[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1]) | ~long_enough[1:] | ~long_enough[:-1]
        # Runs end where the byte before or the match after changes; each samples the match's first document.
        self.heads = np.flatnonzero(change | np.concatenate([[True], before[1:] != before[:-1]]))
        self.bytes = before[self.heads]
        matches = np.flatnonzero(change)
        first = np.minimum.reduceat(np.repeat(docs, sizes)[suffixes], matches)
        self.first = np.where(long_enough[self.heads], first[np.searchsorted(matches, self.heads, "right") - 1], _NO_DOCUMENT)
        lengths = np.diff(np.concatenate([self.heads, [n]]))
        # Where the rows of each run go when its byte is put in front.
        order = np.argsort(self.bytes, kind="stable")
        self.target = np.empty(len(self.heads), np.int64)
        self.target[order] = np.cumsum(lengths[order]) - lengths[order]
        self._run_of = np.repeat(np.arange(len(self.heads), dtype=np.int32), lengths)
        self._sizes = sizes - 1

    def first_documents(self) -> tuple[np.ndarray, np.ndarray]:
        """For each place where a match can start, text by text: its number of places, and its first document.

        All texts are read at once from their ends, one byte further to the front in each step.
        """
        places = np.maximum(self._sizes - MATCH_BYTES + 1, 0)
        offsets = np.cumsum(places) - places
        out = np.empty(int(places.sum()), np.int64)
        active = np.argsort(-self._sizes, kind="stable")
        row, sizes = active.copy(), self._sizes[active]
        run = self._run_of[row]
        for step in range(1, int(sizes[0]) + 1):
            going = np.searchsorted(-sizes, -step, "right")
            active, sizes, row, run = active[:going], sizes[:going], row[:going], run[:going]
            row = self.target[run] + row - self.heads[run]
            run = self._run_of[row]
            if step >= MATCH_BYTES:
                out[offsets[active] + sizes - step] = self.first[run]
        return places, out


def _answer_segments(key: tuple, table: pa.Table) -> pa.Table:
    """For every segment sent, the first document of each long match in it, as runs of equal documents."""
    numbers: dict[bytes, int] = {}
    sent, anchors, docs = [], [], []
    for row_anchors, row_texts, row_sizes, row_docs in zip(table["anchors"], table["texts"], table["sizes"], table["docs"]):
        ends = np.cumsum(np.frombuffer(row_sizes.as_buffer(), np.int32)).tolist()
        data = pa.decompress(row_texts.as_buffer(), ends[-1], "zstd", asbytes=True)
        sent.append(np.array([numbers.setdefault(data[a:b], len(numbers)) for a, b in zip([0, *ends], ends)], np.int64))
        anchors.append(np.frombuffer(row_anchors.as_buffer(), np.uint64))
        docs.append(np.frombuffer(row_docs.as_buffer(), np.int64))
    texts = list(numbers)
    first = np.full(len(texts), _NO_DOCUMENT)
    np.minimum.at(first, np.concatenate(sent), np.concatenate(docs))
    anchor = np.empty(len(texts), np.uint64)
    anchor[np.concatenate(sent)] = np.concatenate(anchors)
    # An anchor with one text needs no index: every match in it starts in the text's first document.
    _, which, counts = np.unique(anchor, return_inverse=True, return_counts=True)
    several = np.flatnonzero(counts[which] > 1)
    lengths = np.array([len(t) - MATCH_BYTES + 1 for t in texts])
    single = np.flatnonzero(counts[which] == 1)
    owners, run_sizes, run_docs = [single], [lengths[single]], [first[single]]
    # Texts with different anchors never match, so each index holds the texts of some anchors only.
    several = several[np.argsort(which[several], kind="stable")]
    filled = np.cumsum([len(texts[i]) for i in several.tolist()]) // INDEX_BYTES
    new_anchor = np.flatnonzero(np.diff(which[several], prepend=-1))
    cuts = new_anchor[np.flatnonzero(np.diff(filled[new_anchor], prepend=-1))] if len(several) else new_anchor
    for some in np.split(several, cuts[1:]) if len(several) else []:
        places, found = RunLengthIndex([texts[i] for i in some.tolist()], first[some]).first_documents()
        heads = np.zeros(len(found), bool)
        heads[np.cumsum(places) - places] = True
        heads[1:] |= found[1:] != found[:-1]
        heads = np.flatnonzero(heads)
        owners.append(np.repeat(some, places)[heads])
        run_sizes.append(np.diff(np.concatenate([heads, [len(found)]])))
        run_docs.append(found[heads])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    n_runs = np.bincount(owner, minlength=len(texts))
    run_sizes, run_docs = np.concatenate(run_sizes)[order], np.concatenate(run_docs)[order]
    offsets = np.cumsum(n_runs) - n_runs
    answers = []
    for mine in sent:
        n = n_runs[mine]
        at = np.repeat(offsets[mine] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        answers.append((n.astype(np.int32).tobytes(), run_sizes[at].astype(np.int32).tobytes(), run_docs[at].tobytes()))
    rows = [table["block"].to_pylist(), [key[0].as_py()] * len(sent), [1] * len(sent), *zip(*answers)]
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(rows, _ANSWER)], schema=_ANSWER)


def _spans(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching spans joined, in order."""
    order = np.argsort(begins, kind="stable")
    begins, ends = begins[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.concatenate([[True], begins[1:] > ends[:-1]])[: len(begins)])
    return begins[new], ends[np.concatenate([new[1:] - 1, [len(ends) - 1]])[: len(new)]]


def _removed(block: Block, answers: pa.Table, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """What goes from the block's text, as joined spans; each document is moved on by its place in the block, to keep them apart."""
    starts, _, owner, text_of, texts, _, _, shard = _shared_segments(block, answers, shards)
    if not texts:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    # Bring the answers of all shards into the order of the block's texts.
    parts = {s: (a, b, c) for s, k, a, b, c in zip(*(answers[n].to_pylist() for n in ("shard", "kind", "a", "b", "c"))) if k == 1}
    order = np.argsort(shard, kind="stable")
    used = np.unique(shard).tolist()
    join = lambda i, kind: np.concatenate([np.frombuffer(parts[s][i], kind) for s in used])
    n_sorted, sizes, first = join(0, np.int32), join(1, np.int32), join(2, np.int64)
    n_runs, offsets = np.empty(len(texts), np.int64), np.empty(len(texts), np.int64)
    n_runs[order], offsets[order] = n_sorted, np.cumsum(n_sorted, dtype=np.int64) - n_sorted
    ends = np.cumsum(sizes, dtype=np.int64)
    begins, stops = [], []
    for at in range(0, len(starts), _SEGMENTS_AT_ONCE):
        text, doc = text_of[at : at + _SEGMENTS_AT_ONCE], owner[at : at + _SEGMENTS_AT_ONCE]
        n = n_runs[text]
        run = np.repeat(offsets[text] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        base = ends[offsets[text]] - sizes[offsets[text]]
        begin = np.repeat(starts[at : at + _SEGMENTS_AT_ONCE] + doc - base, n) + ends[run] - sizes[run]
        gone = first[run] < np.repeat(block.ids[doc], n)
        begin, stop = _spans(begin[gone], (begin + sizes[run] + MATCH_BYTES - 1)[gone])
        begins.append(begin)
        stops.append(stop)
    return _spans(np.concatenate(begins), np.concatenate(stops))


def _remove(shards: int):
    def run(key: tuple, docs: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(docs)
        begins, stops = _removed(block, answers, shards)
        data, out = memoryview(block.data), []
        starts = block.ends - block.sizes
        cuts = np.searchsorted(begins, np.append(starts + np.arange(len(starts)), np.iinfo(np.int64).max)).tolist()
        for i, (doc, start, size) in enumerate(zip(block.ids.tolist(), starts.tolist(), block.sizes.tolist())):
            edges = (np.column_stack([begins[cuts[i] : cuts[i + 1]], stops[cuts[i] : cuts[i + 1]]]) - start - i).ravel().tolist()
            kept, at = hashlib.sha256(), 0
            for begin, stop in zip(edges[::2], edges[1::2]):
                kept.update(data[start + at : start + begin])
                at = stop
            kept.update(data[start + at : start + size])
            out.append((None if doc == _NO_DOCUMENT else doc, size, sum(edges[1::2]) - sum(edges[::2]), edges, kept.hexdigest()))
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(list(zip(*out)) or [[]] * len(_RESULT), _RESULT)], schema=_RESULT)

    return run


def remove_repeats(docs: DataFrame, block_bytes: int = BLOCK_BYTES, wide_anchor: int = WIDE_ANCHOR) -> DataFrame:
    """``doc_id, n_bytes, n_removed, spans, kept_sha256`` for every row of ``docs`` (``doc_id``, ``text``).

    ``spans`` holds the first and last-but-one byte of each removed run, two numbers per run, in the text as
    UTF-8. Matches never cross documents and are judged on the texts as given. A null text
    counts as empty. Rows with equal ids never remove each other's bytes; a null id counts
    as larger than all others. Other columns are ignored; an empty table gives an empty result.
    """
    ship_to_workers(docs.sparkSession)
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_DOCUMENT)).alias("doc_id"),
        F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"),
    )
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, math.ceil(total / block_bytes))
    # An index takes several times its text in memory, so there are more shards than blocks.
    shards = SHARDS_PER_BLOCK * n
    # One exchange of the texts serves all three passes over them.
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(n))).repartition(n, "block")
    sent, answer = spark_schema(_SENT), spark_schema(_ANSWER)
    anchors = blocks.groupBy("block").applyInArrow(_send_anchors(shards), sent)
    shared = anchors.groupBy("shard").applyInArrow(_answer_anchors(wide_anchor), answer)
    segments = blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(_send_segments(shards), sent)
    matches = segments.groupBy("shard").applyInArrow(_answer_segments, answer)
    answers = shared.union(matches)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_remove(shards), spark_schema(_RESULT))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What earlier documents already hold of all ``documents``."""
    found = remove_repeats(read_corpus(spark, tables_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", (F.size("spans") / 2).cast("bigint").alias("n_spans"), "kept_sha256")
