"""From raw documents to training tokens: each stage reads what the one before it kept.

``run`` writes every stage's result as Parquet and reads it back as the next one's documents,
so a stage can be repeated without those before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from padron.llm.bpe import default_vocabulary, encode_texts, load_vocabulary
from padron.llm.mixing import mix_documents
from padron.llm.personal import mask_personal_data
from padron.llm.simhash import drop_near_duplicates
from padron.llm.toxicity import drop_toxic, toxicity_model
from padron.session import job_output_dir


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop toxic documents, as learned from the labelled ones among the source tables."""
    return drop_toxic(docs, toxicity_model(spark, tables_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind."""
    return mask_personal_data(docs)


def mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and cut documents so that the sources reach their target weights."""
    return mix_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the mixed documents: ``doc_id``, ``n_tokens`` and the ids."""
    return encode_texts(docs, load_vocabulary(spark, default_vocabulary()))


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("mixture", mixture),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the tokens."""
    folder = job_output_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, tables_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
