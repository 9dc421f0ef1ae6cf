"""Mixing sources to target weights by Sainte-Laguë apportionment of equal-word blocks.

Targets share out the words of the mix by weight, up to a limit per source. Blocks of
words go to the sources, and each source's blocks to its shards, by highest quotients, so
every quota is a whole number and as near to its share as whole numbers can be. A shard is
a bounded number of documents in a seeded random order, laid end to end; its quota is taken
as whole passes and one run of blocks from a seeded start. Only sizes are added up, and
the same seed gives the same mix.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from padron.llm.batches import read_corpus
from padron.session import materialize, ship_to_workers

# Weights of the sources in code-point order, repeating; null comes last.
WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 32
SHARD_DOCUMENTS = 2_000
WORD = r"[^\x20\x09-\x0D]+"
SEED = 17
_WORD = re.compile(WORD)


def target_words(sizes: np.ndarray, weights: np.ndarray, share: float = MIX_SHARE, most: float = MAX_REPEATS) -> np.ndarray:
    """Words wanted of each source: by weight, none above ``most`` times its size."""
    total, limit = share * sizes.sum(), most * sizes
    out = np.zeros(len(sizes))
    full = np.zeros(len(sizes), bool)
    while not full.all():
        out = np.where(full, limit, 0.0)
        out[~full] = (total - out.sum()) * weights[~full] / weights[~full].sum()
        over = ~full & (out > limit)
        if not over.any():
            break
        full |= over
    return np.minimum(out, limit)


def apportion(votes: np.ndarray, seats: int, most: np.ndarray) -> np.ndarray:
    """Give ``seats`` to the highest quotients ``votes / 1, 3, 5, ...``, at most ``most`` to each.

    The quotient that gets the last seat is found by halving an interval; among equal
    quotients there the choice is fixed but not specified.
    """
    votes = np.asarray(votes, float)
    most = np.where(votes > 0, most, 0).astype(np.int64)
    seats = min(int(seats), int(most.sum()))
    won = lambda quotient: np.minimum(most, np.floor((votes / quotient + 1) / 2)).astype(np.int64)
    if seats == most.sum():
        return most
    low, high = 0.0, 2 * float(votes.max())
    for _ in range(200):
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (middle, high) if won(middle).sum() > seats else (low, middle)
    out = won(high)
    following = np.where(out < most, votes / (2 * out + 1), -1.0)
    out[np.argsort(-following, kind="stable")[: seats - int(out.sum())]] += 1
    return out


def _shard_quotas(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("shard", ignore_index=True)
    blocks = np.maximum(1, -(-group["shard_size"].to_numpy() // BLOCK_WORDS))
    quota = apportion(group["shard_size"].to_numpy(), int(group["seats"].iloc[0]), MAX_REPEATS * blocks)
    return group.assign(blocks=blocks, quota=quota)[["rank", "shard", "shard_size", "blocks", "quota"]]


def _source_plan(sizes: DataFrame) -> DataFrame:
    """One row per source: its size, target, blocks and number of shards.

    Totals per source, not documents, are brought together for this.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs")).toPandas()
    totals = totals.iloc[sorted(range(len(totals)), key=lambda i: (totals["source"][i] is None, totals["source"][i] or ""))]
    size = totals["source_size"].to_numpy(float)
    weight = np.resize(np.array(WEIGHTS, float), len(totals))
    target = target_words(size, weight)
    seats = apportion(target, round(target.sum() / BLOCK_WORDS), -(-MAX_REPEATS * size // BLOCK_WORDS)) if len(totals) else []
    rows = [
        (source, int(n), float(t), int(s), int(-(-docs // SHARD_DOCUMENTS)), rank)
        for rank, (source, n, t, s, docs) in enumerate(zip(totals["source"], size, target, seats, totals["n_docs"]))
    ]
    schema = "source string, source_size bigint, target double, seats bigint, n_shards bigint, rank bigint"
    return sizes.sparkSession.createDataFrame(rows, schema)


def mix_plan(sizes: DataFrame) -> DataFrame:
    """How much of every document the mix takes.

    ``sizes`` has ``doc_id``, ``source``, ``size`` (words) and ``row``, any struct carried along.
    Adds ``source_size``, ``target`` (words wanted of the source), ``taken`` (words taken, repeats
    counted), ``passes`` (whole copies) and ``parts``, further runs of words as pairs of
    first and last-but-one word numbers. Documents without words give none; repeated rows
    are documents of their own; null is a source like any other.
    """
    ship_to_workers(sizes.sparkSession)
    sources = _source_plan(sizes)
    order = F.xxhash64(F.lit(SEED), F.col("doc_id"))
    dealt = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).select(
        "doc_id", "size", "row", "source_size", "target", "seats", "rank", order.alias("place"),
        F.pmod(F.xxhash64(F.lit(SEED + 1), F.col("doc_id")), F.col("n_shards")).alias("shard"),
    )
    quotas = (
        dealt.groupBy("rank", "seats", "shard").agg(F.sum("size").alias("shard_size"))
        .groupBy("rank")
        .applyInPandas(_shard_quotas, "rank bigint, shard bigint, shard_size bigint, blocks bigint, quota bigint")
    )
    line = Window.partitionBy("rank", "shard").orderBy("place", "doc_id", "size")
    first_block = F.pmod(F.xxhash64(F.lit(SEED + 2), F.col("rank"), F.col("shard")), F.col("blocks"))
    word_at = lambda block: F.floor(F.col("shard_size") * block / F.col("blocks"))
    start, end = F.col("end") - F.col("size"), F.col("end")

    def overlap(shift):
        """Words of the document that the run of blocks takes, the run moved by ``shift``."""
        a = F.greatest(start, F.col("run_start") - shift) - start
        b = F.least(end, F.col("run_end") - shift) - start
        return F.struct(a.alias("a"), F.greatest(a, b).alias("b"))

    return (
        dealt.withColumn("end", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)))
        .join(quotas, ["rank", "shard"])
        .withColumn("passes", F.floor(F.col("quota") / F.col("blocks")))
        .withColumn("first", first_block)
        .withColumn("run_start", word_at(F.col("first")))
        # A run past the shard's end goes on at its start.
        .withColumn("last", F.col("first") + F.col("quota") % F.col("blocks"))
        .withColumn("run_end", word_at(F.least("last", "blocks")) + word_at(F.greatest(F.col("last") - F.col("blocks"), F.lit(0))))
        .withColumn("parts", F.filter(F.array(overlap(F.lit(0)), overlap(F.col("shard_size"))), lambda p: p["b"] > p["a"]))
        .withColumn("taken", F.col("passes") * F.col("size") + F.aggregate("parts", F.lit(0).cast("bigint"), lambda n, p: n + p["b"] - p["a"]))
        .select("doc_id", "size", "source_size", "target", "taken", "passes", "parts", "row")
    )


def word_count(text: str = "text"):
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def _words_between(text: str | None, first: int, last: int) -> str | None:
    """The words numbered ``first`` to ``last`` (exclusive) with what stands between them."""
    if text is None:
        return None
    spans = [m.span() for m in _WORD.finditer(text)]
    return text[spans[first][0] : spans[last - 1][1]]


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: ``docs`` (with ``doc_id``, ``source``, ``text``) in the same columns.

    A document stands in it as often as the mix repeats it; a part holds only the words
    taken. ``n_chars``, where there is such a column, follows the text.
    """
    ship_to_workers(docs.sparkSession)
    rows = docs.select("doc_id", "source", word_count().alias("size"), F.struct(*docs.columns).alias("row"))
    entire = F.struct(F.lit(0).cast("bigint").alias("a"), F.col("size").alias("b"))
    pieces = (
        mix_plan(rows)
        .where("taken > 0")
        .select("row", "size", F.explode(F.concat(F.array_repeat(entire, F.col("passes").cast("int")), "parts")).alias("part"))
    )
    # Only texts that are cut go through Python.
    to_cut = F.when((F.col("part.a") > 0) | (F.col("part.b") < F.col("size")), F.col("row.text"))
    cut = F.udf(_words_between, "string", useArrow=True)
    text = F.coalesce(cut(to_cut, "part.a", "part.b"), "row.text")
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return pieces.select(row.alias("row")).select("row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of all ``documents``: ``doc_id, size, source_size, target, taken``."""
    docs = read_corpus(spark, tables_dir, "documents", "doc_id", "source", "text")
    sizes = materialize(docs.select("doc_id", "source", word_count().alias("size"))).withColumn("row", F.struct("doc_id"))
    return mix_plan(sizes).select("doc_id", "size", "source_size", "target", "taken")
