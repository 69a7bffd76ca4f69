"""Text cleaning shared by every column read from a bank export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Export cells that mean "no value": the empty string and these exact tokens.
NULL_TOKENS = ("NA", "N/A", "null", "NULL", "None", "nan", "NaN")


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Null for null, empty or a null token; otherwise the text exactly as exported."""
    c = as_col(c)
    return F.when(c.isNull() | (c == "") | c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip_space(c: Column | str) -> Column:
    """Removes surrounding white space, non-breaking and other Unicode spaces included."""
    return F.regexp_replace(as_col(c), r"(?U)^\s+|\s+$", "")


def contains_any(text: Column, needles: Column) -> Column:
    """True when text contains any entry of the array needles; false for null text or null array."""
    return F.coalesce(F.exists(needles, lambda k: text.contains(k)), F.lit(False))


def in_array(value: Column, values: Column) -> Column:
    """Null-safe exact membership: null value or null array never matches."""
    return F.coalesce(F.array_contains(values, value), F.lit(False))
