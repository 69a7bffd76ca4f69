"""Column expressions: text cleaning, date and money parsing, compiled rules."""

from cashloom.functions.dates import DATE_FORMATS, month_key, parse_txn_date
from cashloom.functions.money import AMOUNT_PATTERN, MONEY, half_up_units, money, money_sum, parse_amount, whole_percent
from cashloom.functions.text import NULL_TOKENS, clean_text, contains_any, in_array, strip_space

__all__ = [
    "AMOUNT_PATTERN",
    "DATE_FORMATS",
    "MONEY",
    "NULL_TOKENS",
    "clean_text",
    "contains_any",
    "half_up_units",
    "in_array",
    "money",
    "money_sum",
    "month_key",
    "parse_amount",
    "parse_txn_date",
    "strip_space",
    "whole_percent",
]
