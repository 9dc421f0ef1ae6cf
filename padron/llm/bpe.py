"""Exact byte-pair encoding and decoding by dynamic programming over prefixes.

For a byte-pair vocabulary the encoding of every prefix of a word ends in one
particular token, and a token can follow another only if encoding the two joined
gives back the same two. So one pass over a word suffices: an automaton reports
every vocabulary token that ends at a position, the one that is compatible with the
last token of the prefix before it is kept, and following these tokens back from
the end gives the ids. The time is linear in the word, however long it is.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.llm.batches import map_columns, read_corpus

# How byte-level vocabularies split a text before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space inside or at the end of a run of white space, where words depend on their neighbours.
_BLANK_RUN = regex.compile(r"\s (?!\S)")
# Encoded words kept per worker; the cache starts afresh beyond it.
CACHED_WORDS = 250_000
CACHED_PAIRS = 400_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    letters from code point 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixEncoder:
    """Encodes and decodes with one vocabulary file of the ``tokenizers`` library."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        letters = byte_letters()
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: bytes(map(letters.__getitem__, t)) for t, i in ids.items() if t not in self.special}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self._rank: dict[tuple[int, int], int] = {}
        # Per token: the rank of the merge that makes it and its two parts.
        self._made = {i: (-1, i, i) for i, b in self.bytes_of.items() if len(b) == 1}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = ids[left], ids[right]
            self._rank[pair] = rank
            self._made.setdefault(ids[left + right], (rank, *pair))
        self._tokens = ahocorasick.Automaton()
        for i in self._made:
            word = self.bytes_of[i].decode("latin-1")
            self._tokens.add_word(word, (i, len(word)))
        self._tokens.make_automaton()
        self._packed = {i: i.to_bytes(4, "little") for i in self.bytes_of}
        self._compatible: dict[tuple[int, int], bool] = {}
        self._words: dict[str, bytes] = {}
        self._pieces: dict[str, bytes] = {}
        self._split = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")

    def compatible(self, left: int, right: int) -> bool:
        """Whether ``left`` and ``right`` stay apart when their joined bytes are encoded.

        The merges that built both tokens are undone from the last to the first. They
        stay apart unless the two parts that then touch would merge before either is
        taken up by its own token; of equal merges the one further left goes first.
        """
        left_taken = right_taken = len(self._rank)
        while True:
            across = self._rank.get((left, right))
            if across is not None and across < left_taken and across <= right_taken:
                return False
            left_made, right_made = self._made[left], self._made[right]
            if left_made[0] < 0 and right_made[0] < 0:
                return True
            if left_made[0] > right_made[0]:
                left_taken, _, left = left_made
            else:
                right_taken, right, _ = right_made

    def _encode_word(self, word: str) -> bytes:
        data = word.encode("utf-8").decode("latin-1")
        last: list[tuple[int, int]] = [(-1, 0)] * len(data)
        known = self._compatible
        if len(known) > CACHED_PAIRS:
            known.clear()
        for end, (token, length) in self._tokens.iter(data):
            if last[end][1]:
                continue
            before = end - length
            if before >= 0:
                pair = last[before][0], token
                fits = known.get(pair)
                if fits is None:
                    fits = known[pair] = self.compatible(*pair)
                if not fits:
                    continue
            last[end] = token, length
        ids, end = [], len(data) - 1
        while end >= 0:
            token, length = last[end]
            ids.append(self._packed[token])
            end -= length
        return b"".join(reversed(ids))

    def _encode_words(self, text: str) -> bytes:
        words, out = self._words, []
        for word in WORDS.findall(text):
            ids = words.get(word)
            if ids is None:
                if len(words) >= CACHED_WORDS:
                    words.clear()
                ids = self._encode_word(word)
                if len(word) < 64:
                    words[word] = ids
            out.append(ids)
        return b"".join(out)

    def _encode_plain(self, text: str) -> bytes:
        """Encode piece by piece, each with the space before it, unless runs of blanks join them."""
        if _BLANK_RUN.search(text):
            return self._encode_words(text)
        first, *rest = text.split(" ")
        pieces, out = self._pieces, [self._encode_words(first)]
        for piece in rest:
            ids = pieces.get(piece)
            if ids is None:
                if len(pieces) >= CACHED_WORDS:
                    pieces.clear()
                ids = self._encode_words(" " + piece)
                if len(piece) < 64:
                    pieces[piece] = ids
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """The token ids of a text as little-endian unsigned 32-bit integers."""
        out, start = [], 0
        for m in self._split.finditer(text):
            out.append(self._encode_plain(text[start : m.start()]))
            out.append(self.special[m.group()].to_bytes(4, "little"))
            start = m.end()
        return b"".join([*out, self._encode_plain(text[start:])])

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> PrefixEncoder:
    return PrefixEncoder(vocabulary)


def load_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """A vocabulary file, read once and sent to the workers (a few MB, whatever the corpus)."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_texts(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """``doc_id, n_tokens, ids`` for every row of ``docs`` (``doc_id``, ``text``).

    ``ids`` is a binary of little-endian unsigned 32-bit integers. A null text counts as
    empty and has no tokens; special tokens written in a text become their own id.
    Repeated rows are encoded alike; other columns are ignored.
    """

    def encode(doc_ids: list, texts: list) -> list:
        encoder = _encoder(vocabulary.value)
        ids = [encoder.encode(t or "") for t in texts]
        return [doc_ids, [len(i) // 4 for i in ids], ids]

    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
    return map_columns(docs.select(F.col("doc_id").cast("bigint"), "text"), encode, schema)


def decode_tokens(tokens: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """``tokens`` (``doc_id``, ``n_tokens``, ``ids``) with the decoded ``text``; null ids give an empty text."""

    def decode(doc_ids: list, counts: list, ids: list) -> list:
        encoder = _encoder(vocabulary.value)
        return [doc_ids, counts, ids, [encoder.decode(i or b"") for i in ids]]

    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary()), ("text", pa.string())]
    )
    return map_columns(tokens.select("doc_id", "n_tokens", "ids"), decode, schema)


def token_digests(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """``doc_id, n_tokens`` and the SHA-256 digests of the ids and of the text decoded from them."""
    return decode_tokens(encode_texts(docs, vocabulary), vocabulary).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256")
    )


def default_vocabulary() -> str:
    """The byte-level vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Token counts and digests of all ``documents`` with the vocabulary file at ``path``."""
    vocabulary = load_vocabulary(spark, path or default_vocabulary())
    return token_digests(read_corpus(spark, tables_dir, "documents", "doc_id", "text"), vocabulary)
