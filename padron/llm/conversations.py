"""The prefix trie of conversations: what shared beginnings hold, and what storing them once would save.

A node stands for the conversations that begin with the same turns. Turns are replaced by 128-bit numbers
first, so their texts never leave the scan. Conversations are then range-partitioned in the order of their
turns, which keeps every node's conversations together however many there are, and each shard lays its own out as
padded matrices of turn numbers, a block of columns at a time. Each figure of a node is a sum over its conversations, of
what each shares with the one before it. A node that crosses shards is therefore the sum of its parts; to see across
the border, a shard also holds the nearest conversation on either side.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from padron.llm.batches import keep, spark_schema
from padron.session import ship_to_workers

SHARD_TURNS = 500_000
# Turns laid out at once; a conversation of any length takes as many blocks as it needs.
COLUMNS = 32
NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NONE = np.iinfo(np.int64).max

# A node that crosses shards has a name, and its part of the conversations ending there as text.
_PARTS = pa.schema(
    [("shard", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
     ("parent_conv_id", pa.int64()), *((name, pa.int64()) for name in _SUMS), ("ends", pa.binary()), ("ends_sha256", pa.string())]
)
_MERGED = pa.schema([f for f in _PARTS if f.name not in ("shard", "parent_conv_id", "ends")])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, path`` per conversation: for every turn in order two hashes of role and text, and the text's bytes."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(
        "turn", F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"), F.octet_length(text).cast("bigint").alias("size")
    )
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("bigint"), F.lit(None).cast(rows.schema["turn"].dataType)))
    ordered = F.transform(F.sort_array(F.collect_list("turn")), lambda t: F.struct(t["a"], t["b"], t["size"]))
    return rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(ordered.alias("path"))


def in_order(turns: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``order`` rearranged by the rows' turns, and how many turns each row then shares with the one before it.

    Row ``r`` has the turns from ``offsets[r]`` on, as numbers from 1. Rows with equal turns keep their order. The first
    row shares -1 turns, less than any other.
    """
    order = order[np.argsort(lengths[order] > 0, kind="stable")]
    shared = np.zeros(len(order), np.int64)
    begin, at = 0, np.flatnonzero(lengths[order] > 0)
    while len(at):
        rows = order[at]
        column = begin + np.arange(min(COLUMNS, int(lengths[rows].max()) - begin))
        place = np.minimum(offsets[rows][:, None] + column, len(turns) - 1)
        matrix = np.where(column < lengths[rows][:, None], turns[place], 0)
        # Rows are sorted among those that share all turns so far; of these, the ones that end here come before them.
        new_group = np.concatenate([[True], (np.diff(at) > 1) | (shared[at[1:]] < begin)])
        goes_on = lengths[rows] > begin + len(column)
        by_turns = np.lexsort([goes_on, *matrix.T[::-1], np.cumsum(new_group)])
        order[at], matrix = rows[by_turns], matrix[by_turns]
        changed = np.logical_or.accumulate(matrix[1:] != matrix[:-1], axis=1)
        same = (~changed & (matrix[1:] > 0)).sum(axis=1)
        shared[at[1:]] = np.where(new_group[1:], shared[at[1:]], begin + same)
        begin += len(column)
        at = at[lengths[order[at]] > begin]
    if len(shared):
        shared[0] = -1
    return order, shared


def _names(path: np.ndarray) -> list[bytes]:
    """A name for the node at every depth of a path, the same wherever the path is met."""
    names = [b"root"]
    for turn in path:
        names.append(hashlib.blake2b(names[-1] + turn.tobytes(), digest_size=16).digest())
    return names


def _joined(ids: np.ndarray) -> bytes:
    return ",".join(map(str, ids.tolist())).encode()


def _shard_nodes(key: tuple, table: pa.Table) -> pa.Table:
    """The nodes of one shard's conversations; those that also hold a neighbour's conversation are parts."""
    paths = table["path"].combine_chunks()
    lengths = np.diff(paths.offsets.to_numpy()).astype(np.int64)
    offsets = np.cumsum(lengths) - lengths
    a, b, sizes = (paths.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(3))
    by_turn = np.lexsort([b, a])
    turns = np.empty(len(a), np.int64)
    turns[by_turn] = np.cumsum(np.concatenate([[True], (np.diff(a[by_turn]) != 0) | (np.diff(b[by_turn]) != 0)])[: len(a)])
    ids, near = table["conv_id"].to_numpy(), table["neighbour"].to_numpy()
    order, shared = in_order(turns, offsets, lengths, np.argsort(ids, kind="stable"))
    ids, near, lengths, offsets = ids[order], near[order], lengths[order], offsets[order]
    names = {n: _names(np.column_stack([a, b])[offsets[i] : offsets[i] + lengths[i]]) for i, n in enumerate(near.tolist()) if n}
    own = near == 0
    # Bytes before each turn, counted over all conversations.
    before = np.concatenate([[0], np.cumsum(sizes)])
    shared_bytes = before[offsets + np.maximum(shared, 0)] - before[offsets]
    leaf = own & (np.concatenate([shared[1:], [-1]]) < lengths)

    columns: list[list] = [[] for _ in _PARTS]
    above = np.full(len(ids), _NONE), np.zeros(len(ids), np.int64)
    for begin in range(0, int(lengths.max()) + 1, COLUMNS):
        rows = np.flatnonzero(lengths >= begin)
        depths = begin + np.arange(min(COLUMNS, int(lengths.max()) + 1 - begin))
        # One entry for each row and depth that it reaches, depth by depth.
        column, entry = np.nonzero(lengths[rows] >= depths[:, None])
        row, depth = rows[entry], depths[column]
        first = shared[row] < depth
        start = np.flatnonzero(first)
        parent_bytes = before[offsets[row] + np.maximum(depth - 1, 0)] - before[offsets[row]]
        add = lambda values: np.add.reduceat(np.where(own[row], values, 0).astype(np.int64), start)
        sums = [
            add(1), add((lengths[row] > depth) & (shared[row] <= depth)), add(leaf[row]), add(np.where(first, 0, shared_bytes[row] - parent_bytes)),
        ]
        conv = np.minimum.reduceat(np.where(own[row], ids[row], _NONE), start)
        crossing = np.maximum.reduceat(near[row], start)
        # What the node above each entry is: in the column before, or at the end of the last block.
        node = np.cumsum(first) - 1
        table_of = np.full((len(depths) + 1, len(ids)), -1)
        table_of[column + 1, row] = node
        up = table_of[column[start], row[start]]
        parent_conv = np.where(up >= 0, conv[up], above[0][row[start]])
        parent_crossing = np.where(up >= 0, crossing[up], above[1][row[start]])
        last = table_of[-1]
        above = np.where(last >= 0, conv[last], _NONE), np.where(last >= 0, crossing[last], 0)

        ending = np.flatnonzero(own[row] & (lengths[row] == depth))
        cuts = np.searchsorted(node[ending], np.arange(len(start) + 1)).tolist()
        ended = ids[row[ending]]
        for i in np.flatnonzero(sums[0]).tolist():
            d, n, over = int(depth[start[i]]), int(crossing[i]), int(parent_crossing[i])
            ends = _joined(ended[cuts[i] : cuts[i + 1]])
            values = (
                key[0].as_py(), names[n][d] if n else None, names[over][d - 1] if over and d else None, d, int(conv[i]),
                None if over or not d else int(parent_conv[i]), *(int(s[i]) for s in sums),
                ends if n else None, None if n else hashlib.sha256(ends).hexdigest(),
            )
            for out, value in zip(columns, values):
                out.append(value)
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PARTS)], schema=_PARTS)


def _merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of each node, which come one after the other in the order of their shards."""
    node: dict | None = None
    ends = hashlib.sha256()

    def merged() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([node | {"ends_sha256": ends.hexdigest()}], schema=_MERGED)

    for batch in batches:
        for i in range(batch.num_rows):
            part = {name: batch[name][i].as_py() for name in batch.schema.names}
            text = part.pop("ends")
            if node is None or part["node"] != node["node"]:
                if node is not None:
                    yield merged()
                node, ends, some = part, hashlib.sha256(text), bool(text)
                continue
            node["conv_id"] = min(node["conv_id"], part["conv_id"])
            for name in _SUMS:
                node[name] += part[name]
            if text:
                ends.update(b"," + text if some else text)
                some = True
    if node is not None:
        yield merged()


def _with_neighbours(paths: DataFrame) -> DataFrame:
    """Every shard's conversations, and beside them the last one before and the first one after the shard."""
    row = F.struct("path", "conv_id")
    edges = paths.groupBy("shard").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    # One row per shard, so a single task can hold them.
    by_shard = Window.orderBy("shard")
    beside = edges.select("shard", F.lag("last").over(by_shard).alias("before"), F.lead("first").over(by_shard).alias("after"))
    parts = [paths.select("shard", "conv_id", "path", F.lit(0).cast("bigint").alias("neighbour"))]
    for number, name in ((1, "before"), (2, "after")):
        parts.append(beside.where(F.col(name).isNotNull()).select("shard", f"{name}.conv_id", f"{name}.path", F.lit(number).cast("bigint")))
    return parts[0].union(parts[1]).union(parts[2])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node of the prefix trie of ``turns`` (``conv_id`` integer, ``turn``, ``role``, ``text``).

    A conversation's turns go by ``turn``, null first; equal ones have a fixed order by content. A null role or text counts
    as empty, and repeated rows are turns of their own. Rows without a ``conv_id`` belong to no
    conversation and are left out. ``conversations`` may name further ids (``conv_id``) that have no turns. Other columns are ignored,
    and without any conversation there is no node.

    ``conv_id`` is the smallest of the node's ``n_convs`` conversations and ``depth`` the number of turns they share;
    ``parent_conv_id`` is the parent's ``conv_id``, null for the root. ``n_children`` counts the next deeper nodes and ``n_leaves``
    the childless ones from here on. ``saved_tokens`` is what storing each shared text once saves from here on, in bytes.
    ``ends_sha256`` is the checksum of the ids that end here, ascending and joined by commas.
    """
    ship_to_workers(turns.sparkSession)
    paths = keep(conversation_paths(turns, conversations), "conversation_paths")
    total = paths.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    shards = paths.repartitionByRange(max(1, math.ceil(total / shard_turns)), "path", "conv_id")
    shards = keep(shards.withColumn("shard", F.spark_partition_id().cast("bigint")), "conversation_shards")
    parts = keep(_with_neighbours(shards).groupBy("shard").applyInArrow(_shard_nodes, spark_schema(_PARTS)), "conversation_nodes")

    crossing = parts.where(F.col("node").isNotNull())
    merged = crossing.select(*_MERGED.names[:-1], "shard", "ends").repartition("node").sortWithinPartitions("node", "shard").drop("shard")
    merged = keep(merged.mapInArrow(_merge_parts, spark_schema(_MERGED)), "conversation_crossings")
    named = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    # A crossing node can have very many children, so they look it up shard by shard.
    in_shard = crossing.select("shard", F.col("node").alias("parent")).join(named, "parent")
    inner = parts.where(F.col("node").isNull()).join(in_shard, ["shard", "parent"], "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    outer = merged.join(named, "parent", "left").withColumnRenamed("above", "parent_conv_id")
    return inner.select(*NODE_COLUMNS).union(outer.select(*NODE_COLUMNS))
