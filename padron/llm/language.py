"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts, up to three bytes long, with the counts of
the bytes that followed them in that language's texts. The next byte's code length comes
from the longest context that was seen; a byte new to it costs an escape to the next
shorter one. A text belongs to the language that codes it in the fewest bits. The counts
are frozen after training.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.llm.batches import map_columns, read_corpus
from padron.llm.samples import MAX_CHARS_PER_LABEL, held_out, labelled_sample

CONTEXT_BYTES = 3
# Texts learned from for each language.
TEXTS_PER_LANGUAGE = 400
UNKNOWN = "und"
_START = b"\n" * CONTEXT_BYTES


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts with the three before it, as one number, and each text's first place."""
    data = np.frombuffer(b"".join(_START + t for t in texts), np.uint8).astype(np.uint32)
    grams = data[CONTEXT_BYTES:].copy()
    for back in range(1, CONTEXT_BYTES + 1):
        grams |= data[CONTEXT_BYTES - back : len(data) - back] << np.uint32(8 * back)
    sizes = np.array([len(t) for t in texts])
    first = np.concatenate([[0], np.cumsum(sizes + CONTEXT_BYTES)[:-1]])
    inside = np.ones(len(grams), bool)
    for gap in range(CONTEXT_BYTES):
        inside[first[1:] - 1 - gap] = False
    return grams[inside], np.concatenate([[0], np.cumsum(sizes)[:-1]])


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


class ContextTree:
    """Frozen byte counts of one language, by context length."""

    def __init__(self, texts: list[bytes]) -> None:
        grams, _ = _grams(texts)
        self._levels = []
        for length in range(CONTEXT_BYTES, -1, -1):
            seen, counts = np.unique(grams & np.uint32((1 << 8 * (length + 1)) - 1), return_counts=True)
            contexts, first = np.unique(seen >> np.uint32(8), return_inverse=True)
            totals = np.bincount(first, counts).astype(np.int64)
            self._levels.append((length, seen, counts, contexts, totals, np.bincount(first)))

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Bits that the last byte of each gram costs after the bytes before it."""
        bits = np.zeros(len(grams))
        left = np.ones(len(grams), bool)
        for length, seen, counts, contexts, totals, kinds in self._levels:
            part = grams & np.uint32((1 << 8 * (length + 1)) - 1)
            count = _find(seen, counts, part)
            total = _find(contexts, totals, part >> np.uint32(8))
            kind = _find(contexts, kinds, part >> np.uint32(8))
            chance = np.where(count > 0, count, kind) / np.maximum(total + kind, 1)
            bits -= np.where(left & (total > 0), np.log2(np.where(chance > 0, chance, 1)), 0)
            left &= count == 0
        return bits + 8 * left


def train_languages(sample: pd.DataFrame) -> dict[str, ContextTree]:
    """A context tree for each ``lang`` of a labelled sample (``text``, ``lang``)."""
    texts = sample["text"].map(str.encode)
    return {lang: ContextTree(list(part)) for lang, part in texts.groupby(sample["lang"]) if part.map(len).sum()}


def predict_languages(docs: DataFrame, trees: dict[str, ContextTree]) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id``, ``text``).

    ``score`` is the predicted language's share of the likelihoods of all languages. A text
    that is null or has no letter gets ``und`` with score 0, as does every text when there
    are no trees. Whole texts are scored; equal code lengths go to the first language in
    alphabetical order. Other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(sorted(trees.items()))

    def predict(doc_ids: list, texts: list) -> list:
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        rows = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if model.value else []
        if rows:
            grams, starts = _grams([texts[i].encode("utf-8", "replace") for i in rows])
            kinds, which = np.unique(grams, return_inverse=True)
            bits = np.stack([np.add.reduceat(tree.code_lengths(kinds)[which], starts) for _, tree in model.value])
            best = bits.argmin(axis=0)
            share = 1 / np.exp2(np.maximum(bits.min(axis=0) - bits, -1000)).sum(axis=0)
            for i, b, s in zip(rows, best.tolist(), share.tolist()):
                names[i], scores[i] = model.value[b][0], s
        return [doc_ids, names, scores]

    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])
    return map_columns(docs.select(F.col("doc_id").cast("bigint"), "text"), predict, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all ``documents``, learned from the labelled rows that are not held out."""
    docs = read_corpus(spark, tables_dir, "documents", "doc_id", "text", "lang")
    trees = train_languages(labelled_sample(docs.where(~held_out() & F.col("text").isNotNull()), "lang", TEXTS_PER_LANGUAGE, MAX_CHARS_PER_LABEL))
    return predict_languages(docs, trees).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
