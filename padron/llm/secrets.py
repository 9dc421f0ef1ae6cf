"""Secrets in texts: assigned passwords, access keys, tokens and long hexadecimal strings.

All rules are compiled into one automaton that reads a text once, from its last byte to
its first. The state after each byte tells for which rules a match starts there. From the leftmost start
of a rule its own automaton then reads on to the longest match, and the search goes on behind it.
"""

from __future__ import annotations

import hashlib
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from padron.llm.automata import Automaton, compile_patterns
from padron.llm.batches import map_columns, read_corpus


class Rule(NamedTuple):
    """A kind of secret. The secret is what the last repeat of ``pattern`` matches, of at least ``least`` bytes.

    A match with a shorter secret is dropped, and the text it covers is not searched again for this kind.
    """

    kind: str
    pattern: str
    least: int
    either_case: bool = False


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", 8, True),
    Rule("access", r"AKIA[A-Z0-9]+", 12),
    Rule("hex", r"[0-9a-f]{32,}", 1),
)
# Published token formats of code hosts, chat, cloud and payment services, signed web tokens and private key files.
TOKEN_RULES = (
    Rule("code_host", r"(gh[pousr]_|github_pat_|glpat-)[A-Za-z0-9_-]+", 20),
    Rule("chat", r"xox[abeprs]-[A-Za-z0-9-]+", 20),
    Rule("cloud", r"AIza[A-Za-z0-9_-]+", 35),
    Rule("payment", r"[rs]k_(live|test)_[A-Za-z0-9]+", 16),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 16),
    Rule("private_key", r"-----BEGIN\x20([A-Z0-9]+\x20)*PRIVATE\x20KEY(\x20BLOCK)?-----[\x0A\x0DA-Za-z0-9+/=]+", 32),
)
RULES = BASE_RULES + TOKEN_RULES
# Bytes read at once, which bounds the memory that a long text takes.
_STEP = 1 << 20

_SPANS = pa.schema([("doc_id", pa.int64()), ("kinds", pa.list_(pa.string())), ("places", pa.list_(pa.int64()))])


@cache
def _automata(rules: tuple[Rule, ...]) -> tuple[Automaton, list[Automaton]]:
    patterns = [(r.pattern, r.either_case) for r in rules]
    return compile_patterns(patterns, backwards=True, anywhere=True), [compile_patterns([p]) for p in patterns]


def _starts(data: bytes, automaton: Automaton) -> tuple[np.ndarray, np.ndarray]:
    """The places where matches start, ascending, and a bit for each rule that has one there."""
    places, found, state, following = [], [], 0, automaton.following
    for end in range(len(data), 0, -_STEP):
        part = data[max(0, end - _STEP) : end]
        states = np.fromiter([state := following[state + byte] for byte in reversed(part)], np.int64, len(part))
        ends = automaton.ends[states >> 8]
        hits = np.flatnonzero(ends)
        places.append(end - 1 - hits)
        found.append(ends[hits])
    if not places:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(places)[::-1], np.concatenate(found)[::-1]


def _longest(data: bytes, start: int, automaton: Automaton) -> tuple[int, int]:
    """Where the longest match from ``start`` ends, and where the shortest does."""
    state, shortest, longest, following, ends = 0, 0, 0, automaton.following, automaton.ends
    for at in range(start, len(data)):
        state = following[state + data[at]]
        if state == automaton.dead:
            break
        if ends[state >> 8]:
            longest = at + 1
            shortest = shortest or longest
    return longest, shortest


def secret_spans(text: str | None, rules: tuple[Rule, ...] = RULES) -> list[tuple[int, int, int]]:
    """``(start, end, rule)`` of every secret, sorted; in characters, the end exclusive."""
    data = (text or "").encode("utf-8", "replace")
    all_rules, single = _automata(rules)
    places, found = _starts(data, all_rules)
    spans = []
    for i, rule in enumerate(rules):
        mine = places[(found >> i) & 1 == 1]
        at = 0
        while at < len(mine):
            start = int(mine[at])
            end, shortest = _longest(data, start, single[i])
            # The shortest match holds one byte of the secret.
            if end - shortest + 1 >= rule.least:
                spans.append((start, end, i))
            at = int(np.searchsorted(mine, end))
    if spans and len(data) != len(text):
        # Bytes that go on a character are not counted.
        first = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        spans = [(int(first[s]) - 1, int(first[e - 1]), i) for s, e, i in spans]
    return sorted(spans, key=lambda s: (s[0], s[2]))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id, kinds, places`` for every row of ``docs`` (``doc_id`` integer, ``text``).

    ``kinds`` names each secret found, by start and then by rule; ``places`` holds two numbers for each, its first
    character and the one after its last. Secrets of one kind never overlap, those of different kinds can. A null or empty
    text has none. Repeated rows give repeated results, and other columns are ignored.
    """

    def spans(ids: list, texts: list) -> list[list]:
        found = [secret_spans(t, rules) for t in texts]
        return [ids, [[rules[i].kind for _, _, i in f] for f in found], [[n for s in f for n in s[:2]] for f in found]]

    return map_columns(docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text"), spans, _SPANS)


def _written(spans: list[tuple]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in all ``documents``: counts and a checksum of the three base kinds, and every span as text."""
    base = [r.kind for r in BASE_RULES]
    schema = pa.schema(
        [("doc_id", pa.int64()), *((f"n_{k}", pa.int64()) for k in base), ("base_sha256", pa.string()), ("spans", pa.string())]
    )

    def digest(ids: list, kinds: list, places: list) -> list[list]:
        spans = [list(zip(k, p[::2], p[1::2])) for k, p in zip(kinds, places)]
        checked = [hashlib.sha256(_written([s for s in row if s[0] in base]).encode()).hexdigest() for row in spans]
        return [ids, *([k.count(kind) for k in kinds] for kind in base), checked, [_written(row) for row in spans]]

    return map_columns(find_secrets(read_corpus(spark, tables_dir, "documents", "doc_id", "text")), digest, schema)
