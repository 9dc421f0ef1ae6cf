"""Codes and keys built from free-text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tenure codes: A tenant (arrendatario), M sharecropper (mediero), P owner (propietario).
TENURE_CODES = ("A", "M", "P")
# Code given to a missing tenure, as the first letter of the text "nan".
MISSING_TENURE_CODE = "N"


def tenure_code(raw: Column) -> Column:
    """First character of the tenure text, upper-cased, with no trimming.

    A missing tenure becomes ``N`` and an empty text stays missing, so a missing
    tenure passes the not-null stage of the funnel and fails the A/M/P stage.
    """
    first = F.upper(F.substring(F.coalesce(raw, F.lit("nan")), 1, 1))
    return F.when(first != "", first)


def owner_key(surname: Column, given_name: Column) -> Column:
    """Surname, a blank and given name, each ``-`` when missing; namesakes merge."""
    return F.concat_ws(" ", F.coalesce(surname, F.lit("-")), F.coalesce(given_name, F.lit("-")))


def last_word(name: Column) -> Column:
    """The last whitespace-separated word of a name (the surname), null if none."""
    word = F.regexp_extract(name, r"(\S+)\s*$", 1)
    return F.when(word != "", word)


def given_names(name: Column) -> Column:
    """Everything before the last blank of a name; a single word is its own given name."""
    return F.regexp_replace(name, " [^ ]*$", "")


def trimmed(c: Column) -> Column:
    """Blanks around removed (any whitespace, not only spaces)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")
