"""Family reconstruction from ordered enumeration rosters.

A roster (``source``) lists people in enumeration order (``row_no``); households
follow each other. A woman is an *anchor* (a mother) when she is not the first
row of her roster, her number of children is filled in (``0`` counts), her sex is
``Female`` and her status ``Married`` or ``Single``. With ``s`` the surname of
the row above her (the head), her *run* of children is the rows below her, for as
long as the surname is ``s`` and the age is below hers; a null ends it.

Every person then gets a family label, first rule that applies:

1. the next row is an anchor, this row has a surname, and she has a child or
   this row is a married man: this row's surname;
2. this row is an anchor with a child: the head's surname;
3. this row is in some anchor's run: its own surname (which is the head's);
4. otherwise ``''``.

How runs are found at scale: let ``key`` be a row's age, or +inf where the row
has no age or starts a new run of surnames. An anchor's run, after its first
child, ends at the first row whose key is not below her age. That row is found
by binary lifting over a sparse table of range maxima of ``key``: level ``k``
holds the maximum over ``2**k`` consecutive rows (finite maxima only), built by
one self-join per level, and each anchor advances by one equi-join per level.
The cost is ``O(rows * log(longest run))``; no anchor is ever paired with rows
beyond its run.

Rows are ordered within a roster in blocks of row numbers, so no task holds a
whole roster; families never cross rosters.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from padron.functions.codes import last_word
from padron.functions.numbers import plain_number
from padron.session import checkpoint_dir, materialize

FEMALE = "Female"
MALE = "Male"
MARRIED = "Married"
MOTHER_STATUSES = ("Married", "Single")
INFINITE_AGE = float("inf")


def typed_roster(lines: DataFrame) -> DataFrame:
    """Roster lines with the surname (last word of the name) and the age as a number."""
    return lines.select(
        "source",
        "row_no",
        last_word(F.col("name")).alias("surname"),
        plain_number(F.col("age")).alias("age"),
        "children",
        "sex",
        "marital_status",
    )


# Rows of a roster are ordered in blocks of this many row numbers; windows run
# within a block, and only per-block summaries are ordered across a roster.
ROW_BLOCK = 1 << 14


def sequenced_roster(typed: DataFrame, block: int = ROW_BLOCK) -> DataFrame:
    """Each row with its position and neighbours within its roster, and its lifting key.

    Ordering a whole roster with one window would put a huge roster in one task.
    Instead rows are numbered and paired with their neighbours within blocks of
    row numbers (window on source and block); a small table of per-block counts
    and first and last rows, ordered per roster, supplies each block's offset and
    the neighbours across block edges.
    """
    married_man = (F.col("sex") == MALE) & (F.col("marital_status") == MARRIED)
    rows = typed.select("*", F.floor(F.col("row_no") / F.lit(block)).cast("long").alias("blk"), married_man.alias("_mm"))
    w = Window.partitionBy("source", "blk").orderBy("row_no")
    local = rows.select(
        "*",
        F.row_number().over(w).alias("_local"),
        F.lag("row_no").over(w).alias("_prev_row_no"),
        F.lag("surname").over(w).alias("_prev_surname"),
        F.lag("_mm").over(w).alias("_prev_mm"),
        F.lead("surname").over(w).alias("_next_surname"),
        F.lead("age").over(w).alias("_next_age"),
    )
    blocks = rows.groupBy("source", "blk").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.struct("row_no", "surname", "_mm"), "row_no").alias("_last"),
        F.min_by(F.struct("surname", "age"), "row_no").alias("_first"),
    )
    wb = Window.partitionBy("source").orderBy("blk")
    edges = blocks.select(
        "source",
        "blk",
        "_n",
        F.coalesce(F.sum("_n").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag("_last").over(wb).alias("_prev_block_last"),
        F.lead("_first").over(wb).alias("_next_block_first"),
    )
    joined = local.join(edges, ["source", "blk"])
    at_start = F.col("_local") == 1
    at_end = F.col("_local") == F.col("_n")
    seq = joined.select(
        "source",
        "row_no",
        "surname",
        "age",
        "children",
        "sex",
        "marital_status",
        (F.col("_offset") + F.col("_local")).alias("pos"),
        F.when(at_start, F.col("_prev_block_last.row_no")).otherwise(F.col("_prev_row_no")).alias("prev_row_no"),
        F.when(at_start, F.col("_prev_block_last.surname")).otherwise(F.col("_prev_surname")).alias("prev_surname"),
        F.when(at_start, F.col("_prev_block_last._mm")).otherwise(F.col("_prev_mm")).alias("prev_married_man"),
        F.when(at_end, F.col("_next_block_first.surname")).otherwise(F.col("_next_surname")).alias("next_surname"),
        F.when(at_end, F.col("_next_block_first.age")).otherwise(F.col("_next_age")).alias("next_age"),
    )
    continues = F.col("surname").isNotNull() & F.col("prev_surname").isNotNull() & (F.col("surname") == F.col("prev_surname"))
    key = F.when(continues & F.col("age").isNotNull(), F.col("age")).otherwise(F.lit(INFINITE_AGE))
    anchor = (
        F.col("prev_row_no").isNotNull()
        & F.col("children").isNotNull()
        & F.coalesce(F.col("sex") == FEMALE, F.lit(False))
        & F.coalesce(F.col("marital_status").isin(*MOTHER_STATUSES), F.lit(False))
    )
    first_child = (
        anchor
        & F.col("prev_surname").isNotNull()
        & F.coalesce(F.col("next_surname") == F.col("prev_surname"), F.lit(False))
        & F.coalesce(F.col("next_age") < F.col("age"), F.lit(False))
    )
    return seq.select("*", key.alias("key"), anchor.alias("is_anchor"), first_child.alias("first_child"))


def _level(df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialise a level table (its finite windows); also tell whether it has any.

    One job computes and caches the level while counting it; the checkpoint then
    writes it from the cache, cutting the lineage.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    finite = kept.count() > 0
    checkpoint_dir(df.sparkSession)
    level = kept.checkpoint(eager=True)
    kept.unpersist()
    return level, finite


def _checkpoint(df: DataFrame) -> DataFrame:
    return materialize(df)


def anchor_runs(seq: DataFrame) -> DataFrame:
    """Per anchor: her age, the head's surname, the length of her run and neighbours."""
    anchors = seq.where("is_anchor").select(
        "source",
        F.col("row_no").alias("anchor_row_no"),
        "pos",
        "age",
        "prev_row_no",
        F.col("prev_surname").alias("head_surname"),
        F.coalesce(F.col("prev_married_man"), F.lit(False)).alias("prev_married_man"),
        "first_child",
    )
    # Level k holds the maximum key over 2**k rows. Levels are added while some
    # window of the top level is all finite, i.e. while a run could still be longer.
    # Only windows with finite maxima are kept: a walker never crosses an infinite
    # one, so a missing window and an infinite one behave alike, and the levels
    # shrink as windows grow.
    level, finite = _level(seq.where(F.col("key") < F.lit(INFINITE_AGE)).select("source", "pos", F.col("key").alias("m")))
    tables = [level]
    while finite:
        step = 2 ** (len(tables) - 1)
        a, b = tables[-1].alias("a"), tables[-1].alias("b")
        nxt = a.join(b, (F.col("a.source") == F.col("b.source")) & (F.col("b.pos") == F.col("a.pos") + step)).select(
            F.col("a.source").alias("source"), F.col("a.pos").alias("pos"), F.greatest("a.m", "b.m").alias("m")
        )
        level, finite = _level(nxt)
        tables.append(level)
    levels = len(tables)
    walkers = anchors.where("first_child").select("source", "anchor_row_no", "age", (F.col("pos") + 2).alias("p"))
    for k in reversed(range(levels)):
        level = tables[k].select("source", F.col("pos").alias("p"), F.col("m"))
        joined = walkers.join(level, ["source", "p"], "left")
        advance = F.coalesce(F.col("m") < F.col("age"), F.lit(False))
        walkers = joined.select("source", "anchor_row_no", "age", F.when(advance, F.col("p") + 2**k).otherwise(F.col("p")).alias("p"))
    ends = walkers.select("source", "anchor_row_no", F.col("p").alias("end_p"))
    runs = anchors.join(ends, ["source", "anchor_row_no"], "left")
    run_length = F.when(F.col("first_child"), F.col("end_p") - F.col("pos") - 1).otherwise(F.lit(0)).cast("bigint")
    return runs.select(
        "source",
        "anchor_row_no",
        "pos",
        "age",
        "prev_row_no",
        "head_surname",
        "prev_married_man",
        run_length.alias("run_length"),
        (run_length > 0).alias("has_child"),
    )


def child_runs(seq: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per anchor and each row of her run of children."""
    spans = runs.where("has_child").select(
        "source",
        "anchor_row_no",
        "head_surname",
        F.explode(F.sequence(F.col("pos") + 1, F.col("pos") + F.col("run_length"))).alias("pos"),
    )
    rows = seq.select("source", "pos", F.col("row_no").alias("child_row_no"))
    return spans.join(rows, ["source", "pos"]).select("source", "anchor_row_no", "child_row_no", "head_surname")


def family_labels(seq: DataFrame, runs: DataFrame, block: int = ROW_BLOCK) -> DataFrame:
    """Every roster row with its family label ('' when none).

    A child carries the surname of its run, so it is enough to know that some run reaches
    the row: the furthest end of the runs begun above it, taken within blocks of rows and
    over the blocks before.
    """
    heads = runs.where(
        (F.col("has_child") | F.col("prev_married_man")) & F.col("head_surname").isNotNull()
    ).select("source", F.col("prev_row_no").alias("row_no"), F.lit(1).alias("rule"), F.col("head_surname").alias("label"), F.lit(None).cast("bigint").alias("run_end"))
    mothers = runs.where("has_child").select(
        "source", F.col("anchor_row_no").alias("row_no"), F.lit(2).alias("rule"), F.col("head_surname").alias("label"),
        (F.col("pos") + F.col("run_length")).alias("run_end"),
    )
    chosen = heads.unionByName(mothers).groupBy("source", "row_no").agg(F.min_by("label", "rule").alias("label"), F.max("run_end").alias("run_end"))
    marked = seq.select("source", "row_no", "pos", "surname", "age").join(chosen, ["source", "row_no"], "left")
    marked = marked.withColumn("rows_block", F.floor(F.col("pos") / block))
    above = Window.partitionBy("source").orderBy("rows_block").rowsBetween(Window.unboundedPreceding, -1)
    reached = (
        marked.groupBy("source", "rows_block").agg(F.max("run_end").alias("block_end"))
        .select("source", "rows_block", F.max("block_end").over(above).alias("reached"))
    )
    within = Window.partitionBy("source", "rows_block").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    is_child = F.greatest("reached", F.max("run_end").over(within)) >= F.col("pos")
    return marked.join(reached, ["source", "rows_block"]).select(
        "source", "row_no", "surname", "age", F.coalesce("label", F.when(is_child, F.col("surname")), F.lit("")).alias("family")
    )


def reconstruct(lines: DataFrame, block: int = ROW_BLOCK) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(sequenced rows, anchor runs, child pairs, labels) for roster lines."""
    seq = _checkpoint(sequenced_roster(typed_roster(lines), block))
    runs = _checkpoint(anchor_runs(seq))
    return seq, runs, child_runs(seq, runs), family_labels(seq, runs, block)


def roster_anchors(runs: DataFrame) -> DataFrame:
    return runs.select(
        "source", F.col("anchor_row_no").alias("row_no"), "age", "head_surname", "run_length", "has_child"
    )


def family_report(labels: DataFrame) -> DataFrame:
    """Per family label over all rosters: persons, persons with an age and their mean age."""
    return labels.groupBy("family").agg(
        F.count(F.lit(1)).alias("persons"), F.count("age").alias("aged"), F.avg("age").alias("mean_age")
    )


def booklet_family_report(labels: DataFrame) -> DataFrame:
    """Per roster and family label: persons, persons with an age and their mean age."""
    return labels.groupBy("source", "family").agg(
        F.count(F.lit(1)).alias("persons"), F.count("age").alias("aged"), F.avg("age").alias("mean_age")
    )
