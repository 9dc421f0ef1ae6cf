"""Land units: inline units inside a cell and the unit column of a row.

Two mechanisms convert areas to hectares.

* A *row unit* in the ``unit`` column scales the row's plain numeric measures.
* An *inline unit* typed inside a cell (``2 CC``, ``500 M``, ``3,5 h``) is read
  by an ordered list of rules. Each rule looks, anywhere in the text and
  case-sensitively, for a number followed by optional blanks and the rule's token.
  The first rule in list order that matches wins, and the leftmost match of its
  pattern gives the number. A value read this way is never scaled by the row unit.

The rules and factors are parameters, so corrected ones can be passed in.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from padron.functions.numbers import decimal_comma

# The number that precedes a token: digits, optionally a dot and more digits.
NUMBER_BEFORE_TOKEN = r"(\d+\.?\d*)\s*"


@dataclass(frozen=True)
class CellRule:
    """One inline-unit rule: a token and how the number before it becomes hectares.

    Exactly one of ``divide_by``, ``multiply_by`` or ``fixed`` is set. ``fixed``
    rules still need a number before the token to match, but ignore its value.
    """

    token: str
    divide_by: float | None = None
    multiply_by: float | None = None
    fixed: float | None = None

    @property
    def pattern(self) -> str:
        return NUMBER_BEFORE_TOKEN + self.token

    def value(self, number: Column) -> Column:
        if self.fixed is not None:
            return F.lit(float(self.fixed))
        if self.divide_by is not None:
            return number / F.lit(float(self.divide_by))
        return number * F.lit(float(self.multiply_by))


# Inline-unit rules in the order they are tried: square metres ("MC", "METROS",
# "M", "m", "mt") divide by 1000, hectares ("H", "h") keep the number, the
# fractions "1/2" and "1 1/2" give 0.5 and 1.5, square cuadras ("CC", "cc")
# multiply by 1.68. "1 1/2" and "mt" come after rules that always match first.
CELL_RULES: tuple[CellRule, ...] = (
    CellRule("MC", divide_by=1000),
    CellRule("H", multiply_by=1),
    CellRule("h", multiply_by=1),
    CellRule("1/2", fixed=0.5),
    CellRule("1 1/2", fixed=1.5),
    CellRule("CC", multiply_by=1.68),
    CellRule("cc", multiply_by=1.68),
    CellRule("METROS", divide_by=1000),
    CellRule("M", divide_by=1000),
    CellRule("m", divide_by=1000),
    CellRule("mt", divide_by=1000),
)


def _first_rule_pattern(rules: tuple[CellRule, ...]) -> str:
    """One regex whose alternatives are the rules, in order; the first that matches wins.

    Each alternative is a lookahead that scans from the start of the text for the
    rule's number and token, so it finds the leftmost match exactly as an
    unanchored search does. The whole text is consumed so that a replacement built
    from the group references yields only the captured numbers.
    """
    branches = "|".join(f"(?=.*?(?<g{i}>\\d+\\.?\\d*)\\s*{r.token})" for i, r in enumerate(rules))
    return f"(?s)^(?:{branches})?.*\\z"


def rule_fields(raw: Column, rules: tuple[CellRule, ...] = CELL_RULES) -> Column:
    """One text per cell holding every rule's captured number, ``|``-separated.

    Only the first matching rule has a number; read it with ``rule_index`` and
    ``rule_number``. Computing this once per cell and reading it twice keeps the
    regex to one pass per cell.
    """
    replacement = "|".join(f"${{g{i}}}" for i in range(len(rules)))
    return F.regexp_replace(decimal_comma(raw), _first_rule_pattern(rules), replacement)


def rule_index(fields: Column) -> Column:
    """0-based index of the first matching rule in ``rule_fields`` output."""
    return F.length(F.regexp_extract(fields, r"^(\|*)", 1))


def rule_number(fields: Column) -> Column:
    """The number before the first matching rule's token, as a double; null if none matched."""
    number = F.regexp_extract(fields, r"^\|*([^|]+)", 1)
    return F.when(number != "", number).try_cast("double")


def _double_array(values) -> Column:
    return F.array(*[F.lit(None).cast("double") if v is None else F.lit(float(v)) for v in values])


def rule_token_of(index: Column, number: Column, rules: tuple[CellRule, ...] = CELL_RULES) -> Column:
    tokens = F.array(*[F.lit(r.token) for r in rules])
    return F.when(number.isNotNull(), F.element_at(tokens, index + 1))


def rule_value_of(index: Column, number: Column, rules: tuple[CellRule, ...] = CELL_RULES) -> Column:
    """Hectares from a rule index and its number (see ``rule_fields``)."""
    k = index + 1
    fixed = F.element_at(_double_array([r.fixed for r in rules]), k)
    divisor = F.element_at(_double_array([r.divide_by for r in rules]), k)
    multiplier = F.element_at(_double_array([r.multiply_by for r in rules]), k)
    return F.when(number.isNotNull(), F.coalesce(fixed, number / divisor, number * multiplier))


def rule_token(raw: Column, rules: tuple[CellRule, ...] = CELL_RULES) -> Column:
    """The token of the first inline-unit rule that matches the cell, else null.

    Convenient for small inputs; large jobs compute ``rule_fields`` once in its own column.
    """
    fields = rule_fields(raw, rules)
    return rule_token_of(rule_index(fields), rule_number(fields), rules)


def rule_value(raw: Column, rules: tuple[CellRule, ...] = CELL_RULES) -> Column:
    """The cell's area in hectares by the first matching inline-unit rule, else null."""
    fields = rule_fields(raw, rules)
    return rule_value_of(rule_index(fields), rule_number(fields), rules)


@dataclass(frozen=True)
class RowUnits:
    """Row-unit conversions: (unit code, operation, amount). Codes match exactly.

    The operation is ``"mul"`` or ``"div"``. ``x * (1/1000)`` and ``x / 1000``
    give different doubles for some inputs, so each profile keeps its own form.
    """

    conversions: tuple[tuple[str, str, float], ...]

    def scale(self, value: Column, unit: Column) -> Column:
        out = value
        for code, op, amount in reversed(self.conversions):
            scaled = value * F.lit(float(amount)) if op == "mul" else value / F.lit(float(amount))
            out = F.when(unit == code, scaled).otherwise(out)
        return out

    def factor(self, unit: Column) -> Column:
        """The multiplicative factor a unit receives; 1 for other units, null for null."""
        out = F.lit(1.0)
        for code, op, amount in reversed(self.conversions):
            f = float(amount) if op == "mul" else 1.0 / float(amount)
            out = F.when(unit == code, F.lit(f)).otherwise(out)
        return F.when(unit.isNotNull(), out)

    def codes(self) -> list[str]:
        return [code for code, _, _ in self.conversions]


# Row units as multiplications: square cuadras x 1.68, metres x 0.001, square metres x 0.0001.
ROW_UNITS_MULTIPLY = RowUnits((("CC", "mul", 1.68), ("M", "mul", 0.001), ("MC", "mul", 0.0001)))
# The same units with divisions: square cuadras x 1.68, metres / 1000, square metres / 10000.
ROW_UNITS_DIVIDE = RowUnits((("CC", "mul", 1.68), ("M", "div", 1000.0), ("MC", "div", 10000.0)))
