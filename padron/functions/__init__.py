"""Column builders: every function takes and returns ``pyspark.sql.Column``."""

from padron.functions.classes import HOLDING_SIZES, OWNER_SIZES, SizeScheme
from padron.functions.codes import given_names, last_word, owner_key, tenure_code, trimmed
from padron.functions.numbers import comma_number, decimal_comma, plain_number
from padron.functions.units import CELL_RULES, CellRule, RowUnits, rule_token, rule_value

__all__ = [
    "CELL_RULES",
    "CellRule",
    "HOLDING_SIZES",
    "OWNER_SIZES",
    "RowUnits",
    "SizeScheme",
    "comma_number",
    "decimal_comma",
    "given_names",
    "last_word",
    "owner_key",
    "plain_number",
    "rule_token",
    "rule_value",
    "tenure_code",
    "trimmed",
]
