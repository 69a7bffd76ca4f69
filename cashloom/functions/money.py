"""Exact money handling: parsing Amount text and whole-unit rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cashloom.functions.text import as_col, clean_text, strip_space

MONEY = "decimal(18,2)"

# A plain decimal number: optional sign, digits, optional point and fraction, optional exponent.
# A number must start with a digit, so ".5" is no amount while "5." is.
AMOUNT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"


def parse_amount(text: Column | str) -> Column:
    """Amount text to ``decimal(18,2)``, rounded half away from zero to cents.

    Thousands separators, currency signs, parentheses, ``inf``/``NaN`` and
    anything else that is not a plain number give null, as does a value too
    large for the type.
    """
    raw = as_col(text)
    # Most cells are plain numbers as they stand; only the others are cleaned.
    return F.coalesce(*[F.when(t.rlike(AMOUNT_PATTERN), t.try_cast(MONEY)) for t in (raw, strip_space(clean_text(raw)))])


def money(c: Column | str) -> Column:
    return as_col(c).cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Sum cast back to money, 0.00 when there is nothing to add."""
    return F.coalesce(F.sum(as_col(c)), F.lit(0)).cast(MONEY)


def half_up_units(c: Column | str) -> Column:
    """Rounds to whole units with halves going up (floor of x + 0.5): -20.50 gives -20."""
    return F.floor(as_col(c) + F.lit(0.5).cast("decimal(2,1)")).cast(MONEY)


def floor_div(num: Column, den: Column) -> Column:
    """Exact floor division of whole numbers held as decimals (den != 0)."""
    n = F.when(den < 0, -num).otherwise(num)
    d = F.abs(den)
    return ((n - F.pmod(n, d)) / d).cast("bigint")


def whole_percent(part: Column, whole: Column) -> Column:
    """floor(part / whole * 100 + 0.5), computed exactly on cents."""
    p = (as_col(part) * 100).cast("decimal(38,0)")
    w = (as_col(whole) * 100).cast("decimal(38,0)")
    return floor_div(p * 200 + w, w * 2)
