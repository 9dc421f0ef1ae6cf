"""Toxic passages as maximum-scoring runs of words.

Each word scores the log-odds of standing in a toxic text rather than a clean one, with
a Dirichlet prior that pulls rare words to nothing, less a constant so that clean
text drifts downwards. The maximal-scoring segments of a text, found in one pass, are
its candidate passages. The best score that chance alone reaches in clean text grows with
the logarithm of its length and follows an extreme-value distribution; what a passage has
above that is its evidence, and a text's evidence becomes a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.llm.batches import map_columns, read_corpus
from padron.llm.samples import MAX_CHARS_PER_LABEL, held_out, labelled_sample
from padron.session import ship_to_workers

# Texts learned from, for toxic and for clean ones.
TEXTS_PER_LABEL = 3000
TOXIC_FROM = 0.3
# The sample is learned from in this many parts.
PARTS = 4
DRIFT = 0.5
PRIOR_WORDS = 200.0
# A word seen in fewer places than this is judged by its first letters.
MIN_PLACES = 4
STEMS = (6, 5, 4)
# Clean texts often hold no scoring word at all; their best scores count as spread at least this much.
LEAST_SPREAD = 1.0
MOST_EVIDENCE = 20.0
_WORD = re.compile(r"[^\W\d_]+")
_MAX_KEPT = 200_000


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(start, end, score)``, end exclusive, in one pass.

    Each candidate keeps the running totals before and after it. A new positive score
    joins back to the nearest candidate that began lower, if that one also ended lower.
    """
    found: list[list] = []
    total = 0.0
    for i in np.flatnonzero(scores > 0).tolist() if len(scores) else []:
        before = total = total + float(scores[(found[-1][4] if found else 0) : i].sum())
        total += float(scores[i])
        start, low = i, before
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= low:
                k = found[k][5]
            if k < 0 or found[k][3] >= total:
                found.append([start, i + 1, low, total, i + 1, k])
                break
            start, low = found[k][0], found[k][2]
            del found[k:]
    return [(start, end, high - low) for start, end, low, high, _, _ in found]


def best_sum(scores: np.ndarray) -> float:
    """The highest score of any segment; 0 for the empty one."""
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    return float((sums - np.minimum.accumulate(sums)).max())


@dataclass
class ToxicityModel:
    """Word scores, the chance level of segment scores, and the curve to a probability."""

    scores: dict[str, float]
    decay: float = 1.0
    level: float = 0.0
    offset: float = -3.0
    slope: float = 1.0
    _cache: dict[str, float] = field(default_factory=dict, repr=False)

    def word_scores(self, words: list[str]) -> np.ndarray:
        cache, out = self._cache, []
        if len(cache) > _MAX_KEPT:
            cache.clear()
        for w in words:
            s = cache.get(w)
            if s is None:
                units = (w, *(w[:n] + "*" for n in STEMS if len(w) >= n))
                s = cache[w] = next((self.scores[u] for u in units if u in self.scores), 0.0) - DRIFT
            out.append(s)
        return np.array(out)

    def passages(self, words: list[str]) -> tuple[float, list[tuple[int, int, float]]]:
        """The text's evidence, and the passages that score above chance."""
        return self.judge(self.word_scores(words))

    def judge(self, scores: np.ndarray) -> tuple[float, list[tuple[int, int, float]]]:
        """``passages`` for a text given by the scores of its words."""
        chance = max(0.0, (self.level + math.log(max(len(scores), 1))) / self.decay)
        best = best_sum(scores)
        if best <= chance:
            return self.decay * (best - chance), []
        found = [p for p in maximal_segments(scores) if p[2] > chance]
        return self.decay * sum(p[2] - chance for p in found), found

    def probability(self, evidence: float) -> float:
        """The chance that a text with this evidence is toxic; beyond ``MOST_EVIDENCE`` it stays level."""
        return 1 / (1 + math.exp(-(self.offset + self.slope * max(-MOST_EVIDENCE, min(MOST_EVIDENCE, evidence)))))


@dataclass
class WordPlaces:
    """The words of a labelled sample as numbers, and the texts in which they stand.

    A word between the same two words counts for one text of a label only, so a passage that many texts copy
    counts once. However often a text repeats a word, that is one place.
    """

    texts: list[np.ndarray]
    words: list[str]
    units: dict[str, int]  # words and stems
    of_word: np.ndarray  # the units of each word, a column for the word and each stem; -1 for none
    word: np.ndarray  # from here on one value per place
    toxic: np.ndarray
    only_part: np.ndarray  # the only part of the sample that holds it, else -1


def word_places(texts: Iterable[str | None], toxic: np.ndarray, part: np.ndarray) -> WordPlaces:
    number: dict[str, int] = {}
    ids = [np.array([number.setdefault(w, len(number)) for w in words_of(t)], np.int64) for t in texts]
    units = dict(number)
    of_word = np.array([[i, *(units.setdefault(w[:n] + "*", len(units)) if len(w) >= n else -1 for n in STEMS)] for w, i in number.items()])
    edge, n = [len(number)], len(number) + 1
    word = np.concatenate([np.zeros(0, np.int64), *ids])
    before = np.concatenate([np.zeros(0, np.int64), *(np.concatenate([edge, i[:-1]]) for i in ids if len(i))])
    after = np.concatenate([np.zeros(0, np.int64), *(np.concatenate([i[1:], edge]) for i in ids if len(i))])
    sizes = [len(i) for i in ids]
    text = np.repeat(np.arange(len(ids)), sizes)
    label, part = toxic[text], part[text]
    pair = np.unique((before * n + word) * 2 + label, return_inverse=True)[1]
    place = pair * n + after
    order = np.lexsort((part, place))
    first = np.flatnonzero(np.diff(place[order], prepend=-1))
    last = np.append(first[1:], len(order))[: len(first)] - 1
    only_part = np.where(part[order[first]] == part[order[last]], part[order[first]], -1)
    found = order[first]
    in_text = text[found] * n + word[found]
    order = np.lexsort((only_part, in_text))
    once = order[np.flatnonzero(np.diff(in_text[order], prepend=-1))]
    return WordPlaces(ids, list(number), units, of_word, word[found[once]], label[found[once]], only_part[once])


def _xlogy(k: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    return k * np.log(np.where(k > 0, ratio, 1))


def word_log_odds(places: WordPlaces, without: int | None = None) -> dict[str, float]:
    """Log-odds of the words and stems that differ between toxic and clean texts by more than chance.

    The likelihood ratio judges that; the more words are tried, the more a difference has to stand out. ``without``
    leaves one part of the sample out.
    """
    kept = np.ones(len(places.word), bool) if without is None else places.only_part != without
    counts = []
    for label in (0, 1):
        by_word = np.bincount(places.word[kept & (places.toxic == label)], minlength=len(places.words))
        known = places.of_word >= 0
        counts.append(np.bincount(places.of_word[known], np.broadcast_to(by_word[:, None], known.shape)[known], len(places.units)))
    clean, bad = counts
    n_clean, n_bad = max(clean.sum(), 1), max(bad.sum(), 1)
    both, share = clean + bad, n_bad / (n_clean + n_bad)
    tried = both >= MIN_PLACES
    expected = np.maximum(both, 1)
    surprise = 2 * (_xlogy(clean, clean / (expected * (1 - share))) + _xlogy(bad, bad / (expected * share)))
    prior = PRIOR_WORDS * both / (n_clean + n_bad) + 0.1
    odds = np.log((bad + prior) / (n_bad + PRIOR_WORDS)) - np.log((clean + prior) / (n_clean + PRIOR_WORDS))
    sure = tried & (surprise > 2 * math.log(tried.sum() + 1) + 4)
    names = list(places.units)
    return {names[i]: float(odds[i]) for i in np.flatnonzero(sure)}


def _fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a logistic curve, by Newton steps with a light penalty."""
    design = np.stack([np.ones(len(x)), x], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weight * (y - p)) - 1e-2 * beta
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def train_toxicity(sample: pd.DataFrame, toxic_share: float | None = None) -> ToxicityModel:
    """Learn from a labelled sample (``text``, ``toxic`` 0 or 1).

    All texts give the word scores. The chance level and the curve come from texts scored by
    words learned without them, one part of the sample after the other. ``toxic_share`` is the share of toxic texts
    where the sample was drawn, if it differs from the sample's own. With fewer than
    ``PARTS`` texts of either label every text gets the same low score.
    """
    toxic = sample["toxic"].to_numpy(int)
    if min((toxic == label).sum() for label in (0, 1)) < PARTS:
        return ToxicityModel({}, slope=0.0)
    part = (sample.groupby("toxic").cumcount() % PARTS).to_numpy()
    places = word_places(sample["text"], toxic, part)
    worded = np.array([len(ids) > 0 for ids in places.texts])
    if not (worded & (toxic == 0)).any():
        return ToxicityModel({}, slope=0.0)
    scores: list[np.ndarray] = [np.zeros(0)] * len(toxic)
    for k in range(PARTS):
        by_word = ToxicityModel(word_log_odds(places, without=k)).word_scores(places.words)
        for i in np.flatnonzero(worded & (part == k)):
            scores[i] = by_word[places.texts[i]]
    clean = np.flatnonzero(worded & (toxic == 0))
    top = np.array([best_sum(scores[i]) for i in clean])
    size = np.log([len(scores[i]) for i in clean])
    # Scale and location of the extreme-value distribution, by its moments after allowing for length.
    decay = math.pi / math.sqrt(6) / max(float(top.std()), LEAST_SPREAD)
    level = float((decay * top - size).mean()) - 0.5772
    model = ToxicityModel(word_log_odds(places), decay, level)
    evidence = np.array([model.judge(scores[i])[0] for i in np.flatnonzero(worded)])
    y = toxic[worded]
    share = toxic.mean() if toxic_share is None else toxic_share
    weight = np.where(y == 1, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))
    model.offset, model.slope = _fit_curve(np.clip(evidence, -MOST_EVIDENCE, MOST_EVIDENCE), y, weight)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, passages`` for every row of ``docs`` (``doc_id``, ``text``).

    ``score`` is the probability that the text is toxic. ``passages`` lists the first and
    last-but-one word numbers of each toxic passage, two per passage. Null and empty texts
    have no evidence and get the score of a text without any. Other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(doc_ids: list, texts: list) -> list:
        m, scores, passages = sent.value, [], []
        for text in texts:
            evidence, found = m.passages(words_of(text))
            scores.append(m.probability(evidence))
            passages.append([n for start, end, _ in found for n in (start, end)])
        return [doc_ids, scores, passages]

    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("passages", pa.list_(pa.int64()))])
    return map_columns(docs.select(F.col("doc_id").cast("bigint"), "text"), score, schema)


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the rows whose ``text`` is more likely toxic than ``TOXIC_FROM``; null texts stay."""
    ship_to_workers(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def clean(text: str | None) -> bool:
        return sent.value.probability(sent.value.passages(words_of(text))[0]) < TOXIC_FROM

    return docs.where(F.udf(clean, "boolean", useArrow=True)("text"))


def toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """The model learned from the labelled ``documents`` that are not held out.

    The sample is chosen among the labels and by the lengths of their texts, so only its own texts are brought
    together: at most ``TEXTS_PER_LABEL`` and ``MAX_CHARS_PER_LABEL`` characters for each label, texts of any length among them.
    """
    labels = read_corpus(spark, tables_dir, "labels", "doc_id", "toxic").where(F.col("toxic").isin(0, 1) & ~held_out())
    toxic_share = labels.agg(F.avg("toxic")).first()[0]
    docs = read_corpus(spark, tables_dir, "documents", "doc_id", "text").where(F.col("text").isNotNull())

    def sampled(rows: pd.DataFrame) -> DataFrame:
        return docs.join(F.broadcast(spark.createDataFrame(list(rows.itertuples(index=False, name=None)), labels.schema)), "doc_id")

    chosen = sampled(labelled_sample(labels, "toxic", TEXTS_PER_LABEL)[labels.columns])
    sizes = chosen.groupBy("doc_id", "toxic").agg(F.max(F.length("text")).alias("size")).toPandas()
    sizes = sizes.sort_values(["toxic", "doc_id"], ignore_index=True)
    by_label = sizes.groupby("toxic")
    fits = sizes[(by_label["size"].cumsum() <= MAX_CHARS_PER_LABEL) | (by_label.cumcount() == 0)]
    texts = sampled(fits[labels.columns]).groupBy("doc_id", "toxic").agg(F.max("text").alias("text")).toPandas()
    return train_toxicity(texts.sort_values(["toxic", "doc_id"], ignore_index=True), toxic_share)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all ``documents``: ``doc_id, held_out, score, predicted, passages``."""
    docs = read_corpus(spark, tables_dir, "documents", "doc_id", "text")
    return score_toxicity(docs, toxicity_model(spark, tables_dir)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "passages"
    )
