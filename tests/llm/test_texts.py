"""Tokens, personal data, mixing, page texts and the learned scorers on small made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from padron.llm import bpe, language, mixing, pages, personal, quality, toxicity

DOCS = "doc_id bigint, text string"
ODD_TEXTS = [None, "", " ", "\n\n", "é" * 5000, "<|endoftext|> a<|endoftext|>", "  two  spaces \n x", "'s 's don't 12½", "a" * 3000, "中文 😀 text"]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.default_vocabulary()


def test_tokens_equal_the_library_and_decode_back(spark, vocabulary):
    rng = random.Random(1)
    letters = " \n\t'sdlaAbc019é中😀²_-<|>.!"
    texts = ODD_TEXTS + ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(800)]
    rows = list(enumerate(texts)) + [(0, None)]
    sent = bpe.load_vocabulary(spark, vocabulary)
    tokens = bpe.decode_tokens(bpe.encode_texts(spark.createDataFrame(rows, DOCS), sent), sent).collect()
    library = Tokenizer.from_file(vocabulary)
    assert len(tokens) == len(rows)
    for r in tokens:
        want = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == want and r.n_tokens == len(want)
        assert r.text == (texts[r.doc_id] or "")


def test_pattern_spans_match_the_patterns_read_plainly(spark):
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, match):
        digits = re.sub(r"\D", "", match)
        if kind == "ip":
            return all(int(p) <= 255 for p in match.split("."))
        if kind == "card":
            total = sum(int(c) * 2 - 9 * (int(c) > 4) if i % 2 else int(c) for i, c in enumerate(reversed(digits)))
            return 12 <= len(digits) <= 19 and total % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    rng = random.Random(2)
    texts = ODD_TEXTS + ["".join(rng.choice("aB1234567890..@@-+ ()%é😀\n") for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    # Made-up numbers and addresses.
    texts += ["pay 4111 1111 1111 1111 or 4111-1111-1111-1112", "x.y@mail.example.com_z@b.c", "1" * 20_000, "+1 (555) 555-0199 " * 300]
    found = personal.find_personal_data(spark.createDataFrame(list(enumerate(texts)), DOCS))
    got = dict(found.select("doc_id", personal.written(F.col("base"))).collect())
    for i, text in enumerate(texts):
        spans = [
            (m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
            for rank, (kind, pattern) in enumerate(plain.items()) for m in re.finditer(pattern, text or "") if valid(kind, m.group())
        ]
        assert got[i] == ",".join(s for _, _, s in sorted(spans))


def test_secrets_are_found_and_masked(spark):
    rng = random.Random(3)
    # Made-up keys and addresses.
    keys = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(30)]
    rows = [(i, f'call of the token = "{k}" and mail a{i}@example.com now', 7) for i, k in enumerate(keys)]
    rows += [(100 + i, f"the harmless word internationalisation{i} stands here", 7) for i in range(60)] + [(999, None, None)]
    masked = {r.doc_id: r for r in personal.mask_personal_data(spark.createDataFrame(rows, DOCS + ", n_chars int")).collect()}
    for i in range(30):
        assert masked[i].text == 'call of the token = "<secret>" and mail <email> now'
        assert masked[i].n_chars == len(masked[i].text)
    assert all(masked[i].text == text for i, text, _ in rows[30:])


# Made-up passwords, numbers, names and addresses; what is private stands in double brackets.
PRIVATE = [
    "my password is [[hunter2]] for now", "password: [[swordfish]]", "Login with PIN [[4711]].", "his ssn [[078-05-1120]] was sent", "passport no. [[C01X00T47]], valid",
    "IBAN [[DE89 3704 0044 0532 0130 00]] please", "iban: [[GB29 NWBK 6016 1331 9268 19]]", 'secret_key = "[[wJalr/XUtnFEMI+bPxRfi]]"', "api key: [[abcdefghijklmnop]]",
    '{"password": "[[correct horse battery]]"}', "dbPassword=[[x9-/+a]]", "ask [[Maria Lopez]] about it", "Dear Mr. [[Okonkwo]], welcome", "She moved to [[12 Old Mill Road]] in May",
    "wohnt in der [[Lindenstraße 5, 10115 Berlin]] seit Mai", "vive en la [[Calle de Alcalá, 12]] ahora", "au [[3, rue de la Paix, 75002 Paris]] depuis",
]
HARMLESS = [
    "Released under the MIT License.\nThe key to success is patience", "Licensed under the Apache License, Version 2.0.", "the password is required and the token is invalid",
    "They met at Victoria Station Street", "the secret of 12 old roads", "on page 12 the street was long", "the account was closed", "Maria went home",
]


@pytest.mark.parametrize("others", [0, 400])
def test_short_and_written_out_private_data_is_masked(spark, others):
    rows = [(i, t.replace("[[", "").replace("]]", "")) for i, t in enumerate(PRIVATE + HARMLESS)]
    rows += [(1000 + i, f"the harmless word internationalisation{i} stands here") for i in range(others)]
    rows += [(9000 + i, f'the token = "{i:05}{"a1b2c3d" * 5}" and the number {10**15 + i}') for i in range(others)]
    masked = dict(personal.mask_personal_data(spark.createDataFrame(rows, DOCS)).collect())
    for i, text in enumerate(PRIVATE):
        assert re.sub("<(secret|name|address)>", "<>", masked[i]) == re.sub(r"\[\[.*\]\]", "<>", text)
    assert [masked[len(PRIVATE) + i] for i in range(len(HARMLESS))] == HARMLESS


def test_highest_quotients_get_the_blocks():
    rng = np.random.default_rng(4)
    for _ in range(200):
        votes, most = rng.integers(0, 50, 6), rng.integers(0, 9, 6)
        seats = int(rng.integers(0, 40))
        won = np.zeros(6, int)
        for _ in range(min(seats, int(most[votes > 0].sum()))):
            won[max((i for i in range(6) if won[i] < most[i] and votes[i]), key=lambda i: (votes[i] / (2 * won[i] + 1), -i))] += 1
        quotients = lambda seats: sorted(v / (2 * k + 1) for v, n in zip(votes, seats) for k in range(n))
        assert quotients(mixing.apportion(votes, seats, most)) == pytest.approx(quotients(won))


def test_mix_reaches_targets_and_texts_follow_it(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", "c", "d", None]), " ".join(["w"] * rng.randint(0, 90)), None, i) for i in range(600)]
    rows += [(1000, "a", None, "x", 1), (3, "a", "again", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string, size string, taken int")
    sizes = docs.select("doc_id", "source", mixing.word_count().alias("size"), F.struct("source").alias("row"))
    plan = mixing.mix_plan(sizes).collect()
    assert sorted(map(str, plan)) == sorted(map(str, mixing.mix_plan(sizes).collect()))
    taken, target = Counter(), {}
    for r in plan:
        assert 0 <= r.taken <= 2 * r["size"]
        taken[r.row.source] += r.taken
        target[r.row.source] = r.target
    assert all(abs(taken[s] - t) <= max(64, 0.01 * t) for s, t in target.items())
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in plan))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(taken.values())


def test_main_text_leaves_out_page_furniture(spark):
    page = """<html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
    <header>Site</header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy now</div>
    <article><header><h1>A &amp; B</h1></header><p>First <b>bold</b>\n text<p>Second&nbsp;one<br>third
    <form><input> Sign up</form><section class="comments"><p>Nice!</p></section></article>
    <aside>Links</aside><footer>&copy; us"""
    plain = "<div><p>Only some words here that make a paragraph.</p></div>"
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", plain), (5, "u", "<<p>&bogus; <"), (6, "u", "<div>" * 3000 + "deep")]
    got = {r.page_id: (r.text, r.n_chars) for r in pages.extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got[1][0] == "A & B First bold text Second one third"
    assert got[2] == got[3] == ("", 0)
    assert got[4][0] == "Only some words here that make a paragraph."
    assert got[6][0] == "deep"


def test_main_text_keeps_all_sections_and_headings():
    long = [f"Sentence {i} tells a good deal, and the next one goes on with it. " * 4 for i in range(4)]
    a, b, c, d = (f"<p>{t}</p>" for t in long)
    menu, end = '<div><a href="/">Home</a> <a href="/n">News</a></div>', '<ul><li><a href="/x">Contact</a></ul>'
    story = " ".join(" ".join(long).split())
    for page in (
        f"<body>{menu}<div><h1>Head</h1><div>{a}{b}</div><div>{c}{d}</div></div>{end}",
        f"<body>{menu}<h1>Head</h1><div>{a}{b}{c}{d}</div>{end}",
        f"<body><div>{menu}<div><h1>Head</h1><div>{a}</div><div>{b}{c}{d}</div></div>{end}</div>",
        f"<body>{menu}<div><article><h1>Head</h1>{a}{b}</article><article>{c}{d}</article></div>{end}",
    ):
        assert pages.main_text(page) == f"Head {story}"


def test_only_whole_names_mark_furniture():
    text = "This sentence tells a good deal, and the next one goes on with it. " * 5
    page = f"""<body><div class="nav">Top</div><div class="content has-sidebar"><article><h1>Head</h1><p>{text}</p>
    <section id="related-work"><h2 id="search">Search</h2><p>Others.</p></section><section id="related"><p>More.</p></section>
    <div class="share-price">It rose.</div><div class="box share-buttons">Send</div></article></div><div id="sidebar">Side</div>"""
    assert pages.main_text(page) == f"Head {text}Search Others. More. It rose."
    assert pages.main_text(f'<body><div class="widget"><p>{text}</p></div><div class="ad">Buy</div>') == text.strip()
    assert pages.main_text(f'<body><p>Short.</p><div class="comments"><p>{text}</p></div>') == "Short."


def test_readers_comments_are_left_out_by_structure():
    text = "This sentence tells a good deal, and the next one goes on with it. " * 6
    note = "<p>I was there too and saw it all myself, well told.</p>"
    story = f"<article class='post comments-open'><h1>Head</h1><p>{text}</p>"
    for comments in (
        f'</article><div class="comment-wrapper"><article class="comment">{note}</article><article class="comment">{note}</article></div>',
        f'</article><div class="user-comments">{note * 3}</div>', f'<article>{note}</article><article>{note}</article></article>',
    ):
        assert pages.main_text(f"<body><div class='has-comments'>{story}{comments}</div>") == f"Head {text.strip()}"
    # Articles inside one without a text of its own are the text.
    parts = f"<body><article><h1>Head</h1><article><p>{text}</p></article><article><p>{text}</p></article></article>"
    assert pages.main_text(parts) == f"Head {text}{text.strip()}"


def test_language_is_found_in_new_texts(spark):
    words = {"x": ["thing", "that", "with", "and"], "y": ["nicht", "auch", "über", "und"]}
    rng = random.Random(6)
    text = lambda lang: " ".join(rng.choice(words[lang]) for _ in range(12))
    trees = language.train_languages(pd.DataFrame([(text(g), g) for g in "xy" * 30], columns=["text", "lang"]))
    rows = [(i, text("xy"[i % 2])) for i in range(60)] + [(100, None), (101, ""), (102, "123 ½²①Ⅷ ..."), (103, "über")]
    got = {r.doc_id: r for r in language.predict_languages(spark.createDataFrame(rows, DOCS), trees).collect()}
    assert all(got[i].lang_pred == "xy"[i % 2] and got[i].score > 0.9 for i in range(60))
    assert {got[i].lang_pred for i in (100, 101, 102)} == {"und"} and got[103].lang_pred == "y"
    assert {r.lang_pred for r in language.predict_languages(spark.createDataFrame(rows, DOCS), {}).collect()} == {"und"}


def test_maximal_segments_match_their_definition():
    """Segments are found by taking the best one and going on at both of its sides."""

    def split(scores, offset):
        best = max(((sum(scores[a:b]), a - b, -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0, 0, 0))
        if best[0] <= 0:
            return []
        a = -best[2]
        b = a - best[1]
        return split(scores[:a], offset) + [(a + offset, b + offset)] + split(scores[b:], offset + b)

    rng = random.Random(7)
    for _ in range(300):
        # Powers of two with random signs leave no ties.
        scores = [s * (1 + rng.random()) for s in rng.choices([-3, -1, 1, 2], k=rng.randint(0, 14))]
        assert [(a, b) for a, b, _ in toxicity.maximal_segments(np.array(scores))] == split(scores, 0)


def test_toxic_texts_are_found_and_clean_ones_kept(spark):
    rng = random.Random(8)
    common, bad = [f"word{chr(97 + i)}" for i in range(26)], ["badone", "badtwo", "badthree"]

    def text(toxic):
        words = [rng.choice(common) for _ in range(rng.randint(10, 80))]
        return " ".join(rng.choice(bad) if toxic and i % 9 == 4 else w for i, w in enumerate(words))

    model = toxicity.train_toxicity(pd.DataFrame([(text(i % 4 == 0), int(i % 4 == 0)) for i in range(800)], columns=["text", "toxic"]))
    rows = [(i, text(i % 3 == 0)) for i in range(150)] + [(999, None), (998, "")]
    docs = spark.createDataFrame(rows, DOCS)
    scored = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    right = sum((scored[i].score >= toxicity.TOXIC_FROM) == (i % 3 == 0) for i in range(150))
    assert right >= 147 and scored[999].score == scored[998].score < toxicity.TOXIC_FROM
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, model).collect()}
    assert kept == {i for i, r in scored.items() if r.score < toxicity.TOXIC_FROM}
    assert toxicity.train_toxicity(pd.DataFrame({"text": [], "toxic": []})).probability(5.0) < toxicity.TOXIC_FROM


def test_repeated_words_match_a_plain_count():
    rng = random.Random(9)
    for _ in range(400):
        words = rng.choices([b"a", b"b"], k=rng.randint(0, 30))
        runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        inside = {i + k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(8)}
        assert quality.repeated_words(words) == len(inside)


def test_rules_are_learned_and_emitted_as_expressions(spark):
    rng = random.Random(10)
    good = lambda: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 7))) for _ in range(40))
    rows = [(i, good() if i % 4 else " ".join(w + "$$%" for w in good().split())) for i in range(400)]
    rows += [(900, None), (901, "few words"), (902, "one two three four five six seven eight\n" * 9)]
    counts = quality.text_counts(spark.createDataFrame(rows, DOCS)).cache()
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id bigint, quality int")
    judged = {r.doc_id: r for r in quality.judge_quality(counts, labels).collect()}
    assert all(judged[i].kept == (i % 4 > 0) for i in range(400))
    assert all(judged[i].base_failed and not judged[i].kept for i in (900, 901, 902))
    assert judged[902].n_dup_lines == 8 and judged[902].n_repeat_words == 72
    assert all(r.kept for r in quality.judge_quality(counts, labels.limit(0)).collect() if not r.base_failed)


def test_few_labelled_texts_teach_toxicity():
    rng = random.Random(11)
    common, bad = [a + b for a in "bcdfghjklm" for b in ("ano", "eri", "oto", "una")], ["badone", "badtwo", "badthree", "badfour"]

    def text(toxic):
        words = rng.choices(common, k=rng.randint(60, 300))
        return " ".join(rng.choice(bad) if toxic and i % 25 == 4 else w for i, w in enumerate(words))

    sample = pd.DataFrame([(text(i % 8 == 0), int(i % 8 == 0)) for i in range(280)], columns=["text", "toxic"])
    model = toxicity.train_toxicity(sample)
    found = [model.probability(model.passages(toxicity.words_of(text(i % 2 == 0)))[0]) >= toxicity.TOXIC_FROM for i in range(200)]
    assert sum(found[::2]) >= 95 and sum(found[1::2]) <= 2
    # Drawn where toxic texts are rarer, the same sample makes them less likely.
    rarer = toxicity.train_toxicity(sample, 0.01)
    assert rarer.probability(0.0) < model.probability(0.0)


def test_words_count_once_for_a_text_and_a_copied_place():
    rng = random.Random(12)
    for _ in range(100):
        texts = [" ".join(rng.choices("abc", k=rng.randint(0, 6))) for _ in range(8)]
        toxic, part = np.array([i % 2 for i in range(8)]), np.array([i // 2 % 2 for i in range(8)])
        places, seen, wanted = toxicity.word_places(texts, toxic, part), set(), set()
        for i in sorted(range(8), key=lambda i: part[i]):
            words = texts[i].split()
            for place in zip(["", *words], words, [*words[1:], ""]):
                if (toxic[i], place) not in seen:
                    seen.add((toxic[i], place))
                    wanted.add((i, place[1]))
        got = Counter((places.words[w], t) for w, t in zip(places.word, places.toxic))
        assert got == Counter((w, toxic[i]) for i, w in wanted)


def test_many_numbers_in_one_text_are_all_placed(spark):
    """Many times the matches that are placed together, over several pieces of text."""
    # Made-up addresses.
    addresses = [f"10.{i % 250}.{i % 199}.{i % 7}" for i in range(5000)]
    text = " é ".join(addresses)
    docs = spark.createDataFrame([(1, text, "x", 0)], DOCS + ", base string, n_chars int")
    spans = personal.find_personal_data(docs).first().base
    assert [text[s.start : s.end] for s in spans] == addresses
    masked = personal.mask_personal_data(docs).first()
    assert masked.text == " é ".join(["<ip>"] * 5000) and masked.base == "x" and masked.n_chars == len(masked.text)
