"""Reading numbers out of transcribed text cells.

Transcribers type numbers as ``12``, ``12,5``, `` 12.5 `` or mixed with words. A
cell is read as a number only when, after trimming blanks, it is a plain decimal
numeral: an optional sign, digits with at most one dot, and at least one digit.
``nan``, ``inf``, exponents and type suffixes are rejected, so the result does not
depend on the quirks of any particular string-to-float routine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal numeral, blanks around allowed.
DECIMAL_NUMERAL = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+))\s*$"


def decimal_comma(c: Column) -> Column:
    """Every comma becomes a dot, so ``12,5`` reads as ``12.5``."""
    return F.translate(c, ",", ".")


# Characters a plain numeral may contain, blanks around included.
_NUMERAL_CHARS = "0123456789.+- \t\n\r\f\u000b"


def plain_number(c: Column) -> Column:
    """The cell as a double when it is a plain decimal numeral, else null.

    Only digits, a sign, dots and blanks may appear; within those, Spark's cast
    accepts exactly an optional sign, digits with at most one dot and at least one
    digit, with blanks around. The character check rules out ``nan``, ``inf``,
    exponents and type suffixes, which the cast alone would accept.
    """
    only_numeral_chars = F.length(F.translate(c, _NUMERAL_CHARS, "")) == 0
    return F.when(only_numeral_chars, c.try_cast("double"))


def comma_number(c: Column) -> Column:
    """``plain_number`` after turning decimal commas into dots."""
    return plain_number(decimal_comma(c))
