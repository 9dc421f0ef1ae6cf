"""The training sample is bounded, the same on every run, and spread over all rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from padron.llm.samples import labelled_sample


def test_sample_is_the_first_rows_by_hash(spark):
    rows = spark.range(40_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 100 > 0, F.col("id") % 50 == 1).alias("label"))
    sample = labelled_sample(rows, "label", 300)
    ranked = rows.where("label IS NOT NULL").orderBy(F.xxhash64("doc_id")).toPandas()
    wanted = ranked.groupby("label").head(300).sort_values(["label", "doc_id"], ignore_index=True)
    assert sample.equals(wanted)


def test_few_or_no_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (2, None), (3, "b")], "doc_id long, label string")
    assert len(labelled_sample(rows, "label", 10)) == 4
    assert labelled_sample(rows.limit(0), "label", 10).empty


def test_long_texts_are_bounded_together(spark):
    rows = spark.createDataFrame([(i, "a" if i % 2 else "b", "x" * (1000 if i % 2 else 90)) for i in range(40)], "doc_id long, label string, text string")
    sample = labelled_sample(rows, "label", 15, max_chars=950)
    assert sample.groupby("label").size().to_dict() == {"a": 1, "b": 10}
