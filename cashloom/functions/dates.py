"""Parsing of export Date text into zone-less time stamps.

Exports mix date spellings, even within one file, so each value is parsed on
its own: the formats below are tried in order and the first that yields a
valid calendar date (and time) wins.  Month-first spellings come before
day-first ones, so ``1/5/2026`` is 5 January while ``13/01/2026`` can only be
13 January.

Parsing never goes through the session time zone: date-only formats are read
as dates and widened to ``timestamp_ntz`` (midnight), and the one format with a
time of day is assembled with ``try_make_timestamp_ntz``.  A value inside a
daylight-saving gap therefore keeps its wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cashloom.functions.text import as_col, clean_text, strip_space

# Accepted Date spellings, in the order they are tried (Spark datetime patterns).
DATE_FORMATS = (
    "yyyy-M-d",
    "yyyy-M-d H:mm:ss",
    "M/d/yyyy",
    "M/d/yy",
    "d/M/yyyy",
    "yyyy/M/d",
    "MMM d, yyyy",
    "MMMM d, yyyy",
)

_DATETIME_RE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])$"

# Digit shape of each date-only format: a cheap test that keeps the parser
# (which throws on every mismatch) away from text it cannot read.
_SHAPES = {
    "yyyy-M-d": r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$",
    "M/d/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
    "M/d/yy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$",
    "d/M/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
    "yyyy/M/d": r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$",
    "MMM d, yyyy": r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$",
    "MMMM d, yyyy": r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$",
}


def _date_with_time(t: Column) -> Column:
    part = [F.regexp_extract(t, _DATETIME_RE, i).try_cast("int") for i in range(1, 7)]
    return F.when(t.rlike(_DATETIME_RE), F.try_make_timestamp_ntz(*part))


def _iso_date(t: Column, fmt: str) -> Column | None:
    """The parts of a date written in digits as ``year-month-day``; null for formats with month names."""
    if "MMM" in fmt:
        return None
    sep = "-" if "-" in fmt else "/"
    part = {name[0]: F.split_part(t, F.lit(sep), F.lit(n)) for n, name in enumerate(fmt.split(sep), 1)}
    year = part["y"] if "yyyy" in fmt else F.concat(F.lit("20"), part["y"])
    return t if fmt == "yyyy-M-d" else F.concat_ws("-", year, part["M"], part["d"])


def _attempt(t: Column, fmt: str) -> Column:
    if "H" in fmt:
        return _date_with_time(t)
    # Casting digits does not throw on a bad date, as parsing by pattern does inside.
    iso = _iso_date(t, fmt)
    date = F.try_to_date(t, fmt) if iso is None else iso.try_cast("date")
    return F.when(t.rlike(_SHAPES[fmt]), date.cast("timestamp_ntz"))


def parse_txn_date(text: Column | str, strict: bool = False) -> Column:
    """``timestamp_ntz`` for a parseable Date cell, null for null tokens and bad text.

    With ``strict`` a cell that has text but matches no format fails the job
    (the batch build's strict mode); null tokens stay null.
    """
    raw = as_col(text)
    # No other format reads what these two do, so they may go first, on the text as it is: most cells need no cleaning.
    plain = [_attempt(raw, fmt) for fmt in ("yyyy-M-d", "M/d/yyyy")]
    # An array of one cell, so that the text is cleaned once and not again for every format.
    cleaned = F.array(strip_space(clean_text(raw)))
    others = F.transform(cleaned, lambda t: F.coalesce(*[_attempt(t, fmt) for fmt in DATE_FORMATS]))
    ts = F.coalesce(*plain, others[0])
    if not strict:
        return ts
    bad = cleaned[0].isNotNull() & ts.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit("unparseable Date: "), cleaned[0])).cast("timestamp_ntz")).otherwise(ts)


def month_key(ts: Column | str) -> Column:
    """The ``yyyy-MM`` month bucket of a time stamp."""
    return F.date_format(as_col(ts), "yyyy-MM")
