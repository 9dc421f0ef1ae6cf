"""Personal data and secrets in texts, with a span classifier trained from weak labels.

Mail and network addresses, card numbers and phones have a checkable form and are found by pattern. Access
keys, passwords, identity numbers, names and postal addresses have none. Candidates for them are long tokens, whatever
follows a word that announces something private, and what a gazetteer tells. Pattern, word-list and context
labelers vote on each, expectation-maximisation estimates how reliable every labeler
is from how they agree, and a linear classifier trained on the resulting probabilities
decides. All work on texts is done by Spark expressions; only counts of vote patterns, of
which there are a few hundred at most, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.llm.batches import read_corpus
from padron.llm.gazetteer import ADDRESS, PERSON, PERSON_INTRO, THINGS
from padron.session import materialize

# Patterns by kind, in the order that breaks ties between spans. A local part can only begin
# where a run of its characters begins or where the last match ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold to have a match at all.
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
# Numbers with a usual grouping: bank accounts (IBAN) and social security numbers.
NUMBERED = r"(?:[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?|[0-9]{3}-[0-9]{2}-[0-9]{4})(?![A-Za-z0-9_-])"
TOKEN = rf"(?<![A-Za-z0-9_])(?:(?<!-){NUMBERED}|[A-Za-z0-9_]{{12,}}+)"
# Kinds that the classifier decides on, ranked after those of PATTERNS.
LEARNED = ("secret", "name", "address")
CONTEXT_CHARS = 32
# Words that announce something private.
PRIVATE_WORDS = (
    "account", "api", "auth", "bearer", "clave", "contraseña", "credential", "iban", "kennwort", "key", "licence", "license", "login", "passphrase",
    "passport", "password", "passwort", "passwd", "pin", "pwd", "secret", "ssn", "social security", "token",
)
# After these even an ordinary word is likely the private value itself.
PASSWORD_WORDS = ("clave", "contraseña", "kennwort", "passphrase", "password", "passwort", "passwd", "pwd")
# Ordinary words that are said about a password or key.
REMARKS = (
    "a", "an", "and", "already", "available", "case", "correct", "empty", "encrypted", "expired", "for", "granted", "hidden", "in", "incorrect", "invalid", "it",
    "missing", "needed", "not", "now", "null", "none", "optional", "protected", "required", "reset", "safe", "secure", "sent", "stored", "strong", "that", "the",
    "to", "too", "true", "false", "used", "valid", "weak", "wrong", "you", "your",
)
_WORDS = "|".join(PRIVATE_WORDS)
_SAYS = "is|was|ist|war|lautet|es|est|set to"
_PASSWORD = rf"(?i:{'|'.join(PASSWORD_WORDS)})[^\p{{L}}]+"
# An announcing word with what leads from it to the value.
INTRO = (
    rf"(?:(?<![\p{{L}}\p{{N}}])|(?<=\p{{Ll}})(?=\p{{Lu}}))(?i:{_WORDS})s?(?![\p{{L}}\p{{N}}])"
    rf"(?:[^\p{{L}}\p{{N}}\n]{{1,3}}(?i:(?:{_WORDS})s?|number|no|nr|nummer|número|code|value|id|{_SAYS})(?![\p{{L}}\p{{N}}]))*+"
    r"(?:\.?[\"']?\s?[:=#>]++\s{0,3}|\.?[\x20\t]{1,3})[\"'`“]?"
)
# What is announced: anything in quotes, groups of capitals and digits, or a run without blanks.
VALUE = (
    r"(?:(?<=[\"'`“])[^\"'`“”\n]{1,200}+(?=[\"'`”])"
    r"|[A-Z0-9]{1,8}(?:\x20[A-Z0-9]{1,8}){0,11}\x20(?=[A-Z]*[0-9])[A-Z0-9]{1,8}(?![\p{L}\p{N}_])"
    r"|[^\s\"'`“”<>,;]*[^\s\"'`“”<>,;.:?)\]}])"
)
_SPAN = "array<struct<start:int,end:int,value:string,before:string>>"
VOTES = 3  # none, for, against
# Matches that are placed together.
BLOCK = 64
# Characters of a text that are looked through to find a place in it.
PIECE = 2048


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def with_before(items: Column, value: Callable[[Column], Column], add: Callable[[Column, Column], Column]) -> Column:
    """Each item as ``struct<item, before>``, where ``before`` adds up the values of all items ahead of it, from 0.

    Appending to an array copies it. So sums are gathered in blocks and only full blocks join the
    others: the work grows little faster than the number of items.
    """

    def step(state: Column, item: Column) -> Column:
        full, now = F.size(state["block"]) >= BLOCK, F.array(state["sum"])
        return F.struct(
            add(state["sum"], value(item)).alias("sum"),
            F.when(full, F.concat(state["full"], F.array(state["block"]))).otherwise(state["full"]).alias("full"),
            F.when(full, now).otherwise(F.concat(state["block"], now)).alias("block"),
        )

    first = F.struct(F.lit(0).alias("sum"), F.array().cast("array<array<int>>").alias("full"), F.array().cast("array<int>").alias("block"))
    sums = lambda all_items: F.aggregate(all_items, first, step, lambda state: F.flatten(F.concat(state["full"], F.array(state["block"]))))
    return bound(items, lambda all_items: F.arrays_zip(all_items.alias("item"), sums(all_items).alias("before")))


def found(text: Column, pattern: str) -> Column:
    """Matches of a pattern, leftmost first and not overlapping, with places in characters.

    What stands between the matches gives their places and the ``before`` context.
    """
    between, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    size = lambda part: F.length(part["between"]) + F.coalesce(F.length(part["value"]), F.lit(0))

    def span(placed: Column) -> Column:
        part, start = placed["item"], placed["before"] + F.length(placed["item"]["between"])
        return F.struct(
            start.alias("start"), (start + F.length(part["value"])).alias("end"), part["value"].alias("value"),
            F.right(part["between"], F.lit(CONTEXT_CHARS)).alias("before"),
        )

    placed = with_before(F.arrays_zip(between.alias("between"), matches.alias("value")), size, lambda a, b: a + b)
    return F.transform(F.filter(placed, lambda p: p["item"]["value"].isNotNull()), span).cast(_SPAN)


def _valid(kind: str) -> Callable[[Column], Column]:
    digits = lambda s: F.regexp_replace(s["value"], "[^0-9]", "")
    if kind == "ip":
        return lambda s: F.forall(F.split(s["value"], r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return lambda s: F.length(digits(s)).between(12, 19) & F.call_function("luhn_check", digits(s))
    if kind == "phone":
        return lambda s: F.length(digits(s)).between(9, 15)
    return lambda s: F.lit(True)


def _ranked(rank: int) -> Callable[[Column], Column]:
    return lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"))


def pattern_spans(text: Column) -> Column:
    """``array<struct<start, rank, end>>`` of the spans of all ``PATTERNS``, in order."""
    spans = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        may = F.contains(text, F.lit(NEEDS[kind])) & (F.lit(kind == "email") | text.rlike("[0-9]"))
        valid = F.filter(F.when(may, found(text, pattern)).otherwise(F.array().cast(_SPAN)), _valid(kind))
        spans.append(F.transform(valid, _ranked(rank)))
    return F.array_sort(F.concat(*spans))


def _without_intro(intro: str) -> Callable[[Column], Column]:
    """A span without the introduction it may begin with, which becomes part of the context."""

    def cut(s: Column) -> Column:
        value = F.regexp_replace(s["value"], f"^{intro}", "")
        head = F.substring(s["value"], F.lit(1), F.length(s["value"]) - F.length(value))
        before = F.right(F.concat(s["before"], head), F.lit(CONTEXT_CHARS))
        return F.struct((s["end"] - F.length(value)).alias("start"), s["end"].alias("end"), value.alias("value"), before.alias("before"))

    return cut


def candidates(text: Column) -> Column:
    """What may be private, each with the text before it and the rank of its kind.

    These are long tokens with a digit, values of any length after an announcing word, persons and
    postal addresses. An ordinary word counts as announced only after a sign or quote, or where a text
    says what a password is.
    """
    digits, none = text.rlike("[0-9]"), F.array().cast(_SPAN)
    tokens = F.filter(F.when(digits, found(text, TOKEN)).otherwise(none), lambda s: s["value"].rlike("[0-9]"))
    announced = F.transform(F.when(text.rlike(INTRO), found(text, INTRO + VALUE)).otherwise(none), _without_intro(INTRO))
    remark = rf"^(?i:{'|'.join(REMARKS)})$"
    announced = F.filter(
        announced,
        lambda s: s["value"].rlike(r"[0-9]|\p{Ll}\p{Lu}|^\S{16}") | s["before"].rlike("[:=#>]\\s*[\"'`“]?$|[\"'`“]$")
        | s["before"].rlike(rf"{_PASSWORD}(?i:{_SAYS})\s+$") & ~s["value"].rlike(remark),
    )
    persons = F.transform(F.when(text.rlike(PERSON), found(text, PERSON)).otherwise(none), _without_intro(PERSON_INTRO))
    places = F.when(digits & text.rlike(ADDRESS), found(text, ADDRESS)).otherwise(none)
    ranked = lambda spans, kind: F.transform(spans, lambda s: s.withField("rank", F.lit(len(PATTERNS) + LEARNED.index(kind))))
    # The same span twice would count twice. The announced one comes first.
    by_place = lambda spans, order: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(order).alias("order"), s.alias("span")))
    same = lambda s, o: (s["start"] == o["start"]) & (s["end"] == o["end"])
    secrets = bound(
        F.array_sort(F.concat(by_place(announced, 0), by_place(tokens, 1))),
        lambda spans: F.transform(F.filter(spans, lambda s, i: (i == 0) | ~same(s, F.get(spans, i - 1))), lambda s: s["span"]),
    )
    return F.concat(ranked(secrets, "secret"), ranked(persons, "name"), ranked(places, "address"))


def labelers() -> dict[str, Callable[[Column], Column]]:
    """Votes on a candidate: 1 for private, 2 against, 0 for no opinion."""
    vote = lambda yes, no=F.lit(False): F.when(yes, 1).when(no, 2).otherwise(0)
    secret = lambda s: s["rank"] == len(PATTERNS)
    announced = lambda s: secret(s) & s["before"].rlike(INTRO + "$")
    loose = lambda s: secret(s) & ~s["before"].rlike(INTRO + "$")
    ordinary = lambda s: s["value"].rlike(r"^\p{L}\p{Ll}{0,15}$") & ~s["before"].rlike(rf"{_PASSWORD}(?:(?i:{_SAYS})[^\p{{L}}]+)?$")
    introduced = PERSON_INTRO + r"$|(?i:address|adresse|anschrift|dirección|domicilio|lives? (?:at|in)|wohnt|wohnhaft|resides? at|habite)[^\p{L}\p{N}]+(?:\p{Ll}+ )?$"
    return {
        # Patterns of the candidate itself.
        "hexadecimal": lambda s: vote(s["value"].rlike("^[0-9a-fA-F]{24,}$") & s["value"].rlike("[a-fA-F]"), loose(s) & s["value"].rlike("[g-zG-Z]{8}")),
        "mixed": lambda s: vote(
            secret(s) & s["value"].rlike(f"[0-9][A-Za-z]+[0-9]+[A-Za-z]|^{NUMBERED}$") | announced(s) & s["value"].rlike("^(?=.*[0-9]).{4,}$"),
            loose(s) & s["value"].rlike("^(?:[0-9]+|[A-Za-z_]+[0-9]{1,4})$") | announced(s) & (ordinary(s) | (F.length(s["value"]) < 4)),
        ),
        # Word lists on what stands before it, and on what it is made of.
        "announced": lambda s: vote(announced(s) | ~secret(s) & s["before"].rlike(introduced), loose(s) & s["before"].rlike(r"[a-z]{2} $")),
        "gazetteer": lambda s: vote(~secret(s) & ~s["value"].rlike(f" (?:{'|'.join(THINGS)})$"), (s["rank"] == len(PATTERNS) + 1)),
        # The way it is written into its context.
        "assigned": lambda s: vote(s["before"].rlike(r"[=:]\s*[\"']?$"), loose(s) & s["before"].rlike(r"[a-z,.] $")),
    }


def _features(span: Column) -> list[Column]:
    votes = [label(span) for label in labelers().values()]
    return [*votes, (F.length(span["value"]) >= 24).cast("int"), span["before"].rlike("[\"']$").cast("int")]


def estimate_reliability(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The chance that each vote pattern is private, by expectation-maximisation.

    ``votes`` has a row for each pattern and a column for each labeler. Starting from the majority,
    every labeler's vote frequencies on private and other tokens are estimated in turn with
    the chances they imply. Having no opinion says nothing, and a vote for never counts against: kinds of
    private data that are rare beside others keep the meaning of their votes.
    """
    chance = np.clip(0.5 + 0.4 * np.sign((votes == 1).sum(axis=1) - (votes == 2).sum(axis=1) - 0.5), 0.1, 0.9)
    for _ in range(rounds):
        weight = np.stack([(1 - chance) * counts, chance * counts])
        log_odds = np.log(weight.sum(axis=1) + 1)
        odds = np.full(len(votes), log_odds[1] - log_odds[0])
        for labeler in votes.T:
            table = np.stack([np.bincount(labeler, w, VOTES) for w in weight]) + 0.5
            gain = np.diff(np.log(table / table.sum(axis=1, keepdims=True)), axis=0)[0]
            odds += np.array([0, max(gain[1], 0), min(gain[2], 0)])[labeler]
        chance = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
    return chance


def _inputs(features: np.ndarray) -> np.ndarray:
    """One 0/1 input for each vote for, each vote against, and each further feature."""
    votes, rest = features[:, : len(labelers())], features[:, len(labelers()) :]
    return np.concatenate([np.ones((len(features), 1)), votes == 1, votes == 2, rest], axis=1)


def _majority() -> np.ndarray:
    """Weights by which the majority of votes decides: what holds for votes never seen in training."""
    n = len(labelers())
    return np.array([-0.5] + [1.0] * n + [-1.0] * n + [0.0] * 2)


def train_spans(candidate_rows: DataFrame) -> list[float]:
    """Weights of the span classifier, from a table with one ``candidate`` struct per row.

    Only the number of candidates with each combination of features is collected. Without
    candidates the majority of votes decides.
    """
    names = [f"f{i}" for i in range(len(labelers()) + 2)]
    table = (
        candidate_rows.select(*(f.alias(n) for f, n in zip(_features(F.col("candidate")), names)))
        .groupBy(*names).count().orderBy(*names).collect()
    )
    start = _majority()
    if not table:
        return start.tolist()
    rows = np.array([list(r) for r in table], np.int64)
    features, counts = rows[:, :-1], rows[:, -1].astype(float)
    wanted = estimate_reliability(features[:, : len(labelers())], counts)
    x, weights = _inputs(features), start.copy()
    # The constant stays: how rare private data is must not outweigh a vote that few candidates get.
    free = x[:, 1:]
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = free.T @ (counts * (wanted - p)) - 0.1 * (weights - start)[1:]
        curve = (free * (counts * p * (1 - p))[:, None]).T @ free + 0.1 * np.eye(free.shape[1])
        weights[1:] += np.clip(np.linalg.solve(curve, slope), -2, 2)
    return weights.tolist()


def is_private(weights: list[float]) -> Callable[[Column], Column]:
    """The classifier as an expression on a candidate."""

    def decide(span: Column) -> Column:
        features = _features(span)
        votes, rest = features[: len(labelers())], features[len(labelers()) :]
        inputs = [(v == 1).cast("int") for v in votes] + [(v == 2).cast("int") for v in votes] + rest
        score = F.lit(weights[0])
        for weight, x in zip(weights[1:], inputs):
            score = score + F.lit(weight) * x
        return score > 0

    return decide


def all_spans(base: Column, candidate: Column, weights: list[float]) -> Column:
    """Pattern spans and the private candidates that lie inside none of them nor in each other, in order."""
    # In this order whatever holds a span comes before it, so the furthest end so far tells whether one does.
    outward = lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), s["rank"].alias("rank"))
    private = F.transform(F.filter(candidate, is_private(weights)), outward)
    placed = with_before(F.array_sort(F.concat(F.transform(base, outward), private)), lambda s: -s["back"], lambda a, b: F.greatest(a, b))
    kept = F.filter(placed, lambda p: (p["item"]["rank"] < len(PATTERNS)) | (-p["item"]["back"] > p["before"]))
    span = lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), (-s["back"]).alias("end"))
    return F.array_sort(F.transform(kept, lambda p: span(p["item"])))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, [*PATTERNS, *LEARNED]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["rank"]], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, base, spans`` for every row of ``docs`` (``doc_id``, ``text``).

    Both are arrays of ``start``, ``rank`` (of the kind) and ``end``; ``base`` holds the pattern spans, ``spans``
    these and the classifier's. A null text counts as empty and has none. Repeated rows
    are treated alike; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(docs.select("doc_id", pattern_spans(text).alias("base"), candidates(text).alias("candidates")))
    weights = train_spans(rows.select(F.explode("candidates").alias("candidate")))
    return rows.select("doc_id", "base", all_spans(F.col("base"), F.col("candidates"), weights).alias("spans"))


def _cut(pieces: Column, start: Column, end: Column) -> Column:
    """Characters ``start`` to ``end``, exclusive, of a text given in pieces of ``PIECE`` characters."""
    first = F.floor(start / PIECE).cast("int")
    count = F.greatest(F.ceil(end / PIECE).cast("int") - first, F.lit(0))

    def part(piece: Column, i: Column) -> Column:
        skipped = F.greatest(start - (first + i) * PIECE, F.lit(0))
        return F.substring(piece, skipped + 1, F.greatest(end - (first + i) * PIECE - skipped, F.lit(0)))

    return F.array_join(F.transform(F.slice(pieces, first + 1, count), part), "")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in angle brackets.

    Overlapping spans are replaced together, under the kind of the first. ``n_chars``, where there is
    such a column, follows the text; null texts stay null. Other columns may have any name.
    """
    weights = train_spans(docs.select(F.explode(candidates(F.col("text"))).alias("candidate")))
    kinds = F.array(*(F.lit(f"<{kind}>") for kind in [*PATTERNS, *LEARNED]))
    text = F.col("doc.text")
    # Columns of their own, so that each is worked out once for a text.
    rows = docs.select(F.struct("*").alias("doc")).select("doc", pattern_spans(text).alias("base"), candidates(text).alias("candidates"))
    rows = rows.select("doc", all_spans(F.col("base"), F.col("candidates"), weights).alias("spans"))
    rows = rows.select("doc", "spans", F.when(F.size("spans") > 0, F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))).alias("pieces"))
    placed = with_before(F.col("spans"), lambda s: s["end"], lambda a, b: F.greatest(a, b))
    apart = F.filter(placed, lambda p: p["item"]["start"] >= p["before"])
    replaced = F.transform(apart, lambda p: F.concat(_cut(F.col("pieces"), p["before"], p["item"]["start"]), kinds[p["item"]["rank"]]))
    rest = _cut(F.col("pieces"), F.array_max(F.transform("spans", lambda s: s["end"])), F.length(text))
    masked = F.when(F.size("spans") > 0, F.concat(F.array_join(replaced, ""), rest)).otherwise(text)
    out = rows.select(F.col("doc").withField("text", masked).alias("doc")).select("doc.*")
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all ``documents``: counts by kind, a digest of the pattern spans, and all spans."""
    rows = find_personal_data(read_corpus(spark, tables_dir, "documents", "doc_id", "text"))
    count = lambda rank: F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("bigint")
    return rows.select(
        "doc_id", *(count(rank).alias(f"n_{kind}") for rank, kind in enumerate(PATTERNS)),
        F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
    )
