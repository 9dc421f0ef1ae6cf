"""Near-duplicate vectors by quantised tile products with exact error bounds.

Distinct vectors are dealt into bands; each pair of bands is one task. There the unit
vectors are rounded to 8-bit integers, whose products a float matrix product adds up
without error, and the norms of what rounding left out bound how far each product can
be from the true cosine. Only pairs that the bound cannot rule out are computed again in
double precision.

Every vector is compared with every other, so the arithmetic grows with the square of
the number of distinct vectors; memory per task and the rows written do not.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.llm.batches import read_corpus
from padron.llm.components import connected_components
from padron.session import materialize, ship_to_workers

MIN_COSINE = 0.95
# Distinct vectors in a band: two bands of 1,000 components take 64 MB in a task.
BAND_VECTORS = 8192
TILE = 1024
# Integer products add up exactly in 32-bit floats below 2**24, so longer vectors are cut there.
_EXACT_COMPONENTS = 2**24 // 127**2


def _quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers (as floats), their scales, and the norm of each rounding error."""
    scale = np.abs(unit).max(axis=1) / 127
    rounded = np.rint(unit / scale[:, None])
    error = np.linalg.norm(unit - rounded * scale[:, None], axis=1)
    return rounded.astype(np.float32), scale, error


def _integer_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    total = np.zeros((len(a), len(b)))
    for k in range(0, a.shape[1], _EXACT_COMPONENTS):
        total += a[:, k : k + _EXACT_COMPONENTS] @ b[:, k : k + _EXACT_COMPONENTS].T
    return total


def _linked_pairs(a: tuple, b: tuple, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of two tiles with a cosine of at least ``min_cosine``."""
    (ua, qa, sa, ea), (ub, qb, sb, eb) = a, b
    # |x.y - x'.y'| <= |x - x'| |y| + |x'| |y - y'|, with |y| = 1 and |x'| <= 1 + |x - x'|.
    slack = ea[:, None] + (1 + ea)[:, None] * eb[None, :] + 1e-9
    i, j = np.nonzero(_integer_products(qa, qb) * sa[:, None] * sb[None, :] + slack >= min_cosine)
    if len(i) * 16 > len(ua) * len(ub):
        exact = (ua @ ub.T)[i, j]
    else:
        exact = np.einsum("ij,ij->i", ua[i], ub[j])
    keep = exact >= min_cosine
    return i[keep], j[keep]


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from each node to the smallest node of its component: one per node at most."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            moved = label != np.arange(len(nodes))
            return nodes[moved], nodes[label[moved]]
        label = new


def _compare_bands(min_cosine: float):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("links", pa.int64())])

    def tiles(table: pa.Table) -> list[tuple]:
        ids = table["vec_id"].to_numpy()
        copies = table["copies"].to_numpy()
        vectors = table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        out = []
        for start in range(0, len(ids), TILE):
            part = vectors[start : start + TILE].astype(np.float64)
            unit = part / np.linalg.norm(part, axis=1)[:, None]
            out.append((ids[start : start + TILE], copies[start : start + TILE], (unit, *_quantise(unit))))
        return out

    def run(key: tuple, table: pa.Table) -> pa.Table:
        low, high = key[1].as_py(), key[2].as_py()
        band = table["band"].to_numpy()
        left = tiles(table.filter(pa.array(band == low)))
        right = left if low == high else tiles(table.filter(pa.array(band == high)))
        links = {}
        ends_a, ends_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for x, (ids_a, copies_a, a) in enumerate(left):
            for y, (ids_b, copies_b, b) in enumerate(right):
                if low == high and y < x:
                    continue
                i, j = _linked_pairs(a, b, min_cosine)
                if low == high and x == y:
                    i, j = i[i < j], j[i < j]
                for ids, at, other in ((ids_a, i, copies_b[j]), (ids_b, j, copies_a[i])):
                    count = np.bincount(at, other, len(ids)).astype(np.int64)
                    for k in np.flatnonzero(count).tolist():
                        links[ids[k]] = links.get(ids[k], 0) + int(count[k])
                a_, b_ = _spanning(ids_a[i], ids_b[j])
                ends_a.append(a_)
                ends_b.append(b_)
        a, b = _spanning(np.concatenate(ends_a), np.concatenate(ends_b))
        n = len(links)
        return pa.Table.from_arrays(
            [
                pa.array([*a.tolist(), *links]),
                pa.array([*b.tolist(), *links]),
                pa.array([0] * len(a) + list(links.values()), pa.int64()),
            ],
            schema=schema,
        ) if n else schema.empty_table()

    return run


def vector_links(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id``, ``embedding``).

    ``n_links`` counts the other rows whose cosine with this one, in double precision, is at
    least ``min_cosine``; ``component_id`` is the smallest ``vec_id`` reachable over links and
    ``kept`` marks that row. Vectors that are null, empty, zero or hold null or non-finite
    components link with nothing, nor do vectors of different lengths. Copies of one vector
    are compared once and counted; other columns are ignored; an empty table gives an
    empty result.
    """
    spark = vectors.sparkSession
    ship_to_workers(spark)
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
    usable = F.expr(
        "coalesce(size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
        " AND exists(embedding, x -> x <> 0), false)"
    )
    # Adding zero turns a negative zero into a plain one, so that equal vectors are equal keys.
    good = rows.where(usable).withColumn("embedding", F.expr("transform(embedding, x -> x + 0D)"))
    distinct = materialize(
        good.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    )
    n_bands = max(1, math.ceil(distinct.count() / BAND_VECTORS))
    band = F.pmod(F.xxhash64("vec_id"), F.lit(n_bands))
    dealt = distinct.select("vec_id", "copies", "embedding", F.size("embedding").alias("length"), band.alias("band"))
    meetings = F.transform(
        F.sequence(F.lit(0), F.lit(n_bands - 1)),
        lambda other: F.struct(F.least("band", other).alias("low"), F.greatest("band", other).alias("high")),
    )
    found = materialize(
        dealt.withColumn("pair", F.explode(meetings))
        .select("length", F.col("pair.low").alias("low"), F.col("pair.high").alias("high"), "band", "vec_id", "copies", "embedding")
        .groupBy("length", "low", "high")
        .applyInArrow(_compare_bands(min_cosine), "a bigint, b bigint, links bigint")
    )
    counts = found.where("links > 0").groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("a <> b").select("a", "b"))
    classes = (
        distinct.join(counts, "vec_id", "left")
        .join(groups, F.col("vec_id") == F.col("node"), "left")
        .select(
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    linked = good.join(classes, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``embeddings`` table."""
    return vector_links(read_corpus(spark, tables_dir, "embeddings", "vec_id", "embedding"))
