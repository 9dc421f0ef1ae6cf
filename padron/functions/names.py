"""The plain form of names, in which accents, case and blanks make no difference."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@cache
def _base_letters() -> tuple[str, str]:
    """Every composed character beside the single one that its decomposition leaves without marks."""
    composed, base = [], []
    for char in map(chr, range(0x80, sys.maxunicode + 1)):
        # A decomposition in angle brackets changes the character's look, not its composition.
        if unicodedata.decomposition(char)[:1] in ("", "<"):
            continue
        letters = [c for c in unicodedata.normalize("NFD", char) if unicodedata.category(c)[0] != "M"]
        if len(letters) == 1:
            composed.append(char)
            base.append(letters[0])
    return "".join(composed), "".join(base)


def plain_form(text: Column) -> Column:
    """``text`` without accents, in lower case, with single blanks and none around; null stays null.

    Characters are decomposed and their combining marks dropped. Those that decompose into several letters (Korean
    syllables) stay whole.
    """
    unmarked = F.regexp_replace(F.translate(text, *_base_letters()), r"\p{M}+", "")
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.lower(F.when(ascii_only, text).otherwise(unmarked))
    return F.trim(F.regexp_replace(lowered, r"(?U)[\s\x1c-\x1f]+", " "))


def filled(text: Column) -> Column:
    """Whether a plain form holds anything; false for null."""
    return F.coalesce(text != "", F.lit(False))
