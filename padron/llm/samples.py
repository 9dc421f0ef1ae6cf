"""Bounded samples of labelled texts to train on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A sample holds texts of any length; their characters together are bounded.
MAX_CHARS_PER_LABEL = 8_000_000


def held_out() -> Column:
    """Rows set aside for measuring: a quarter, by the checksum of ``doc_id``; never null."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def labelled_sample(rows: DataFrame, label: str, per_label: int, max_chars: int | None = None) -> pd.DataFrame:
    """At most ``per_label`` rows for each value of ``label``, the same ones on every run.

    Rows without a label are left out. The order of a hash of ``doc_id`` decides, so each
    label's sample is spread over all its rows. Hashes are evenly spread, so the count of a
    label's rows tells how far to look: about twice the rows wanted are ranked, however many there are.
    With ``max_chars`` a label's ``text`` values hold no more characters together, but at least its first text is taken.
    """
    labelled = rows.where(F.col(label).isNotNull())
    # One count per label: the models trained on the sample hold far more for each.
    sizes = F.broadcast(labelled.groupBy(label).agg(F.count("*").alias("_rows")))
    depth = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    first = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), *rows.columns)
    size = F.length("text") if max_chars else F.lit(0)
    fits = F.sum(size).over(first.rowsBetween(Window.unboundedPreceding, 0)) <= (max_chars or 0)
    return (
        labelled.join(sizes, label)
        .where(depth * F.col("_rows") <= 2 * per_label + 1000)
        .select(*rows.columns, F.row_number().over(first).alias("_place"), fits.alias("_fits"))
        .where((F.col("_place") <= per_label) & (F.col("_fits") | (F.col("_place") == 1)))
        .drop("_place", "_fits")
        .toPandas()
        .sort_values([label, "doc_id"], ignore_index=True)
    )
