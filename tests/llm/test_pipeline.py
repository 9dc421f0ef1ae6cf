"""All stages of the corpus pipeline, one after the other, on the small tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline as P


def test_every_stage_works_on_what_the_last_one_kept(spark, tables_small, scratch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    documents = spark.read.parquet(os.path.join(tables_small, "documents.parquet"))
    docs, kept = documents, {}
    for name, stage in P.STAGES:
        stage(spark, docs, tables_small).write.parquet(os.path.join(scratch, name))
        docs = spark.read.parquet(os.path.join(scratch, name))
        if name != P.STAGES[-1][0]:
            assert docs.columns == documents.columns
        kept[name] = [r.doc_id for r in docs.select("doc_id").collect()]
    every = {r.doc_id for r in documents.select("doc_id").collect()}
    # Stages that filter keep most documents, each once, and masking keeps them all.
    assert len(kept["toxicity"]) == len(set(kept["toxicity"])) >= 0.8 * len(every) and set(kept["toxicity"]) <= every
    assert len(kept["near_duplicates"]) == len(set(kept["near_duplicates"])) and set(kept["near_duplicates"]) <= set(kept["toxicity"])
    assert sorted(kept["personal_data"]) == sorted(kept["near_duplicates"])
    assert set(kept["mixture"]) <= set(kept["personal_data"]) and sorted(kept["tokens"]) == sorted(kept["mixture"])
    texts = documents.groupBy("text").count().where("count > 1 AND length(text) > 100").select("text")
    copies = spark.read.parquet(os.path.join(scratch, "near_duplicates")).join(texts, "text").groupBy("text").count()
    assert copies.where("count > 1").isEmpty()
