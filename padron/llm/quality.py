"""Text quality by learned decision lists over simple text statistics.

Labelled statistics teach an ordered list of rules, each a conjunction of thresholds such
as ``repeat_share > 0.2 AND mean_word <= 3.1``, found by sequential covering: a rule is
grown condition by condition on one part of the sample, pruned on the other, and kept while
it is right often enough; the texts it covers are set aside for the next rule. The list is
emitted as one conditional Spark expression, so it can be read, edited and stored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.llm.batches import map_columns, read_corpus
from padron.llm.samples import labelled_sample
from padron.session import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
# Labelled texts learned from, for either label; only their statistics reach the driver.
TEXTS_PER_LABEL = 10_000
# A rule must be right for this share of the texts it rejects, and reject this many of the sample.
MIN_PRECISION = 0.9
MIN_COVERED = 5
MAX_RULES = 12
MAX_CONDITIONS = 4
_WORD_LINE = re.compile(r"[^ \t-\r]")

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stutters")
STATISTICS = ("n_words", "mean_word", "symbol_share", "dup_line_share", "repeat_share", "words_per_line", "stutter_share")


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words that stand in a run of ``window`` words (a power of two) found twice or more."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    width = 1
    while width < window:
        # Equal runs of twice the width are equal pairs of numbered runs.
        _, ids = np.unique(ids[:-width] * (len(words) + 1) + ids[width:], return_inverse=True)
        width *= 2
    again = np.bincount(ids)[ids] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[: len(again)] += again
    edges[window : window + len(again)] -= again
    return int((np.cumsum(edges)[:-1] > 0).sum())


def count_text(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one text, all zero for null."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if _WORD_LINE.search(line)]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        sum(map(eq, words, words[1:])),
    )


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``COUNTS`` of every row of ``docs`` (``doc_id``, ``text``)."""

    def count(doc_ids: list, texts: list) -> list:
        rows = [count_text(t) for t in texts]
        return [doc_ids, *(list(c) for c in zip(*rows))] if rows else [[] for _ in range(len(COUNTS) + 1)]

    schema = pa.schema([("doc_id", pa.int64()), *((name, pa.int64()) for name in COUNTS)])
    return map_columns(docs.select(F.col("doc_id").cast("bigint"), "text"), count, schema)


def statistics() -> dict[str, Column]:
    """The statistics that rules may use, from the ``COUNTS`` columns."""
    per = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return {
        "n_words": F.col("n_words").cast("double"),
        "mean_word": per("word_chars", "n_words"),
        "symbol_share": per("n_symbols", "word_chars"),
        "dup_line_share": per("n_dup_lines", "n_lines"),
        "repeat_share": per("n_repeat_words", "n_words"),
        "words_per_line": per("n_words", "n_lines"),
        "stutter_share": per("n_stutters", "n_words"),
    }


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.statistic].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        value = statistics()[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def covers(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    out = np.ones(len(rows), bool)
    for condition in rule:
        out &= condition.holds(rows)
    return out


def _best_condition(rows: pd.DataFrame, bad: np.ndarray) -> Condition | None:
    """The threshold that gains most information about bad texts (as in first-order rule learning)."""
    before = np.log2(max(bad.mean(), 1e-12))
    best, best_gain = None, 1e-9
    for name in STATISTICS:
        values = rows[name].to_numpy()
        order = np.argsort(values, kind="stable")
        v, caught = values[order], np.cumsum(bad[order])
        cuts = np.flatnonzero(v[:-1] < v[1:])
        if not len(cuts):
            continue
        below = caught[cuts].astype(float)
        for above, hits, size in ((False, below, cuts + 1), (True, caught[-1] - below, len(v) - cuts - 1)):
            gain = hits * (np.log2(np.maximum(hits, 1e-12) / size) - before)
            k = int(gain.argmax())
            if gain[k] > best_gain:
                best_gain, best = gain[k], Condition(name, above, float((v[cuts[k]] + v[cuts[k] + 1]) / 2))
    return best


def _worth(rule: Rule, rows: pd.DataFrame, bad: np.ndarray) -> float:
    hit = covers(rule, rows)
    right, wrong = int((hit & bad).sum()), int((hit & ~bad).sum())
    return (right - wrong) / max(right + wrong, 1)


def learn_rules(sample: pd.DataFrame, label: str = "quality") -> list[Rule]:
    """Ordered rules that reject texts, from rows of ``STATISTICS`` labelled 0 (bad) or 1 (good)."""
    rules: list[Rule] = []
    rest = sample.reset_index(drop=True)
    part = np.arange(len(rest)) % 3
    while len(rules) < MAX_RULES:
        bad = rest[label].to_numpy() == 0
        grow, prune = part != 0, part == 0
        rule: Rule = ()
        rows, left = rest[grow], bad[grow]
        while len(rule) < MAX_CONDITIONS and left.any() and not left.all():
            condition = _best_condition(rows, left)
            if condition is None:
                break
            rule += (condition,)
            hit = condition.holds(rows)
            rows, left = rows[hit], left[hit]
        if not rule:
            break
        rule = max((rule[:n] for n in range(1, len(rule) + 1)), key=lambda r: (_worth(r, rest[prune], bad[prune]), -len(r)))
        hit = covers(rule, rest)
        if hit.sum() < MIN_COVERED or any((bad & hit & p).sum() < MIN_PRECISION * (hit & p).sum() for p in (grow, prune)):
            break
        rules.append(rule)
        rest, part = rest[~hit].reset_index(drop=True), part[~hit]
    return rules


def rejecting_rule(rules: list[Rule]) -> Column:
    """The number of the first rule that rejects a text, from 1; null if none does."""
    out = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        matches = rule[0].column()
        for condition in rule[1:]:
            matches = matches & condition.column()
        out = F.when(matches, F.lit(number)).otherwise(out)
    return out


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def judge_quality(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """``counts`` with ``base_failed``, ``rule`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). A text is dropped if it has fewer than
    ``MIN_WORDS`` words, if over ``MAX_REPEAT_PERCENT`` percent of its words stand in repeated
    runs, or by the learned ``rule``. Without labels only the two fixed rules apply.
    """
    labelled = counts.where(~base_failed()).join(labels.where("quality IN (0, 1)"), "doc_id")
    sample = labelled_sample(
        labelled.select("doc_id", "quality", *(c.alias(name) for name, c in statistics().items())), "quality", TEXTS_PER_LABEL
    )
    return (
        counts.withColumn("base_failed", base_failed())
        .withColumn("rule", rejecting_rule(learn_rules(sample)))
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for all ``documents``, with rules learned from ``labels``."""
    counts = materialize(text_counts(read_corpus(spark, tables_dir, "documents", "doc_id", "text")))
    judged = judge_quality(counts, read_corpus(spark, tables_dir, "labels", "doc_id", "quality"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )
