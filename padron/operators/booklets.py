"""Roster booklets that hold the same people in the same order: enumerations transcribed twice.

Two booklets have as many lines in common as can be paired between them in order, with equal name and age. A pair counts if
that is at least ``MIN_COMMON`` lines and half of the shorter booklet. Such a pair shares at least half the lines
of the shorter booklet in any order, so it shares several of that booklet's rarer lines. Booklets meet by
these, what they share in any order is counted next, and only pairs with enough are read in order. A few
lines are common to most booklets by chance, so that one shared line alone would bring nearly all of them together.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from padron.session import materialize, ship_to_workers

MIN_COMMON = 20


def common_in_order(a: np.ndarray, b: np.ndarray) -> int:
    """The largest number of equal entries that can be paired between ``a`` and ``b``, both sides in order.

    ``ends[k]`` is the earliest place in ``b`` where k + 1 pairs can end.
    """
    places = defaultdict(list)
    for place in range(len(b) - 1, -1, -1):
        places[b[place]].append(place)
    ends: list[int] = []
    for line in a:
        # From the last place to the first, so that one line of ``a`` is paired once.
        for place in places.get(line, ()):
            k = bisect_left(ends, place)
            if k == len(ends):
                ends.append(place)
            else:
                ends[k] = place
    return len(ends)


def _needed(lines: Column) -> Column:
    return F.greatest(F.lit(MIN_COMMON), F.ceil(lines / 2))


def _few(lines: Column) -> Column:
    """How many of the rarer lines a pair has to share."""
    return F.ceil(_needed(lines) / 10)


def _side(df: DataFrame, mark: str) -> DataFrame:
    return df.select("line", *[F.col(c).alias(f"{c}_{mark}") for c in ("source", "lines", "times")])


def _met(tokens: DataFrame) -> DataFrame:
    """Pairs of booklets that share some of the shorter one's rarer lines, as every pair with enough in common does."""
    rarest_first = Window.partitionBy("source").orderBy("booklets", "line").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("times").over(rarest_first), F.lit(0))
    lines = F.col("lines")
    # The lines after these are too few to make up for sharing less than a few of these.
    rare = tokens.withColumn("before", before).where((F.col("before") < lines - _needed(lines) + _few(lines)) & (F.col("booklets") > 1))
    longer = F.struct("lines_s", "source_s") < F.struct("lines_l", "source_l")
    together = _side(rare, "s").join(_side(tokens, "l"), "line").where(longer).groupBy("source_s", "source_l", "lines_s")
    shared = together.agg(F.sum(F.least("times_s", "times_l")).alias("shared"))
    return shared.where(F.col("shared") >= _few(F.col("lines_s"))).select("source_s", "source_l")


def _tokens(counts: DataFrame) -> DataFrame:
    """The lines of booklets that are long enough, with the booklet's length and the number of booklets that hold the line."""
    in_booklet, by_line = Window.partitionBy("source"), Window.partitionBy("line")
    long_enough = counts.withColumn("lines", F.sum("times").over(in_booklet)).where(F.col("lines") >= MIN_COMMON)
    return long_enough.withColumn("booklets", F.count("*").over(by_line))


def _candidates(counts: DataFrame) -> DataFrame:
    """Pairs of booklets that share enough lines in any order, the first with no more lines than the second."""
    tokens = materialize(_tokens(counts))
    shared = _met(tokens).join(_side(tokens, "s"), "source_s").join(_side(tokens, "l").drop("source_s"), ["source_l", "line"])
    totals = shared.groupBy("source_s", "source_l", "lines_s", "lines_l").agg(F.sum(F.least("times_s", "times_l")).alias("shared"))
    return totals.where(F.col("shared") >= _needed(F.col("lines_s")))


_COMMON = pa.schema([("source_s", pa.string()), ("source_l", pa.string()), ("common_lines", pa.int64())])


def _read_in_order(key: tuple, shorter: pa.Table, longer: pa.Table) -> pa.Table:
    in_order = lambda table: table.sort_by("row_no")["line"].to_numpy().tolist()
    common = common_in_order(in_order(shorter), in_order(longer))
    return pa.Table.from_arrays([pa.array([v]) for v in (key[0].as_py(), key[1].as_py(), common)], schema=_COMMON)


def booklets_transcribed_twice(lines: DataFrame) -> DataFrame:
    """Pairs of booklets (``source``, ``row_no``, ``name``, ``age``) with enough lines in common, and how many.

    Lines without a name or an age do not count. ``source_a`` comes before ``source_b``.
    """
    ship_to_workers(lines.sparkSession)
    counting = lines.where(F.col("name").isNotNull() & F.col("age").isNotNull()).select("source", "row_no", F.xxhash64("name", "age").alias("line"))
    pairs = materialize(_candidates(counting.groupBy("source", "line").agg(F.count("*").alias("times"))))
    # Each line is eight bytes here, so that a task can hold two booklets whole.
    grouped = []
    for side in ("source_s", "source_l"):
        lines_of = counting.withColumnRenamed("source", side).join(pairs.select("source_s", "source_l"), side)
        # The two sides come from one table, and new names tell their columns apart.
        named = lines_of.select("source_s", "source_l", "row_no", "line").toDF("s", "l", "row_no", "line")
        grouped.append(named.groupBy("s", "l"))
    common = grouped[0].cogroup(grouped[1]).applyInArrow(_read_in_order, "source_s string, source_l string, common_lines bigint")
    found = pairs.join(common, ["source_s", "source_l"]).where(F.col("common_lines") >= _needed(F.col("lines_s")))
    first = F.col("source_s") < F.col("source_l")
    pick = lambda a, b: F.when(first, F.col(a)).otherwise(F.col(b))
    return found.select(
        pick("source_s", "source_l").alias("source_a"), pick("source_l", "source_s").alias("source_b"),
        pick("lines_s", "lines_l").alias("lines_a"), pick("lines_l", "lines_s").alias("lines_b"), "common_lines",
    )
