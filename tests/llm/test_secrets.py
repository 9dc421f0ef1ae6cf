"""Secret scans against the rules read by a regular-expression library, on random made-up texts.

Every credential below is invented for the test.
"""

from __future__ import annotations

import random
import re
import string

import pytest

from padron.llm.automata import compile_patterns
from padron.llm.secrets import BASE_RULES, RULES, find_secrets, secret_spans

PLAIN = {
    "assign": (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}


def plain_spans(text):
    out = []
    for i, (pattern, good) in enumerate(PLAIN.values()):
        out += [(*m.span(), i) for m in re.finditer(pattern, text) if good(m)]
    return sorted(out, key=lambda s: (s[0], s[2]))


def test_base_spans_equal_a_plain_search():
    rng = random.Random(3)
    parts = ["password", "PassWD", "token", "secret", "api_key", "APIkey", '"', "'", " ", "  ", ":", "=", "é", "中", "\n", "AKIA", "AKI", "A", "-", ".",
             "f" * 31, "0" * 32, "ab12", "XYZ12345", "tokentoken", "ſecret", "😀"]
    found = 0
    for _ in range(6000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        want = plain_spans(text)
        assert [s for s in secret_spans(text) if s[2] < len(BASE_RULES)] == want, text
        found += len(want)
    assert found > 1000


def test_automata_equal_a_regular_expression_library():
    rng = random.Random(4)
    for pattern in ["a(b|cd)*e?", "[a-c]{2,3}d|bb+", "(ab|a)(bc|c)", "[^ab]a{2}", r"\x61[b\-]+", "(a?b){0,2}c"]:
        automaton = compile_patterns([(pattern, False)])
        for _ in range(800):
            text = "".join(rng.choice("abcde-") for _ in range(rng.randint(0, 7)))
            state = 0
            for byte in text.encode():
                state = automaton.following[state + byte]
            assert bool(automaton.ends[state >> 8]) == bool(re.fullmatch(pattern, text)), (pattern, text)


def test_unsupported_patterns_are_refused():
    for pattern in ["a.b", "^a", "a)b", "*a"]:
        with pytest.raises(ValueError):
            compile_patterns([(pattern, False)])


def test_token_formats_and_odd_rows(spark):
    rng = random.Random(6)
    letters = lambda n: "".join(rng.choice(string.ascii_letters) for _ in range(n))
    texts = {
        "code_host": f"see ghp_{letters(36)}.", "chat": f"xoxb-123-{letters(24)}", "cloud": f"é AIza{letters(35)}",
        "payment": f"sk_live_{letters(24)}", "web_token": f"eyJ{letters(9)}.eyJ{letters(9)}.{letters(30)}",
        "private_key": f"-----BEGIN RSA PRIVATE KEY-----\n{letters(64)}\n",
    }
    rows = [(i, t, "x") for i, t in enumerate(texts.values())]
    rows += [(50, None, "x"), (51, "", "x"), (None, "AKIA" + "B" * 12, "x"), (52, "deadbeef" * 300_000, "x"), (0, rows[0][1], "x")]
    got = find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string, kinds string")).collect()
    assert len(got) == len(rows)
    kinds = {r.doc_id: r.kinds for r in got}
    assert [kinds[i] for i in range(len(texts))] == [[k] for k in texts]
    assert kinds[50] == kinds[51] == [] and kinds[None] == ["access"] and kinds[52] == ["hex"]
    assert [r.places for r in got if r.doc_id == 52] == [[0, 2_400_000]]
    assert find_secrets(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
    assert len({r.kind for r in RULES}) == len(RULES)
