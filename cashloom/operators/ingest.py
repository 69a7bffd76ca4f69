"""Typing of landed export lines.

Every cell arrives as raw text.  Columns are bound by the file's header name:
a column the header lacks is null for all of that file's lines (older manual
exports have no ``Original Statement``).  Text keeps its exact spelling apart
from null tokens; Date and Amount are parsed by
``cashloom.functions.dates`` and ``cashloom.functions.money``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashloom.functions.dates import month_key, parse_txn_date
from cashloom.functions.money import parse_amount
from cashloom.functions.text import clean_text
from cashloom.operators.snapshots import LANDING_ROOT, qualifies

# Typed column -> (raw line column, CSV header name it is bound to).
BINDINGS = {
    "txn_date": ("txn_date", "Date"),
    "merchant": ("merchant", "Merchant"),
    "category": ("category", "Category"),
    "account": ("account", "Account"),
    "statement": ("original_statement", "Original Statement"),
    "notes": ("notes", "Notes"),
    "amount": ("amount", "Amount"),
    "tags": ("tags", "Tags"),
}

TYPED_COLUMNS = [
    "household_id",
    "export_id",
    "line_no",
    "txn_ts",
    "merchant",
    "category",
    "account",
    "statement",
    "notes",
    "tags",
    "amount",
    "month",
    "valid",
]

RAW_COLUMNS = ["txn_date", "merchant", "category", "account", "original_statement", "notes", "amount", "tags"]


def bound(name: str) -> Column:
    """Raw text of a typed column, null when the file's header lacks it."""
    src, header_name = BINDINGS[name]
    return F.when(F.array_contains(F.col("header"), header_name), F.col(src))


def with_file(lines: DataFrame, export_files: DataFrame) -> DataFrame:
    """Attaches ``household_id`` and ``header`` of each line's file."""
    return lines.join(export_files.select("export_id", "household_id", "header"), "export_id")


def typed_columns(strict_dates: bool = False) -> list[Column]:
    """Projection from (line + file) rows to the typed ledger columns."""
    txn_ts = parse_txn_date(bound("txn_date"), strict=strict_dates)
    amount = parse_amount(bound("amount"))
    return [
        F.col("household_id"),
        F.col("export_id"),
        F.col("line_no"),
        txn_ts.alias("txn_ts"),
        clean_text(bound("merchant")).alias("merchant"),
        clean_text(bound("category")).alias("category"),
        clean_text(bound("account")).alias("account"),
        clean_text(bound("statement")).alias("statement"),
        clean_text(bound("notes")).alias("notes"),
        clean_text(bound("tags")).alias("tags"),
        amount.alias("amount"),
        month_key(txn_ts).alias("month"),
        (txn_ts.isNotNull() & amount.isNotNull()).alias("valid"),
    ]


def type_lines(
    lines: DataFrame, export_files: DataFrame, keep_raw: bool = False, strict_dates: bool = False
) -> DataFrame:
    """Typed lines; verbatim repeats are kept (callers de-duplicate where it matters).

    ``strict_dates`` makes an unparseable Date fail the job instead of typing as null.
    """
    joined = with_file(lines, export_files)
    raw = [F.col(c).alias(f"raw_{c}") for c in RAW_COLUMNS] if keep_raw else []
    return joined.select(*typed_columns(strict_dates), *raw)


def ingest_exports(lines: DataFrame, export_files: DataFrame, keep_raw: bool = False) -> DataFrame:
    """One typed row per distinct (export_id, line_no).

    Repeats of a line are verbatim copies, so a hash ``distinct`` over the raw
    row removes them with map-side combining before any shuffle.
    """
    return type_lines(lines.distinct(), export_files, keep_raw=keep_raw)


def quarantine(typed_with_raw: DataFrame) -> DataFrame:
    """Lines that could not be typed (``valid`` false): their keys, which come first, and their raw text."""
    raw = [f"raw_{c}" for c in RAW_COLUMNS]
    return typed_with_raw.where(~F.col("valid")).select(*typed_with_raw.columns[:3], *raw)


def laid_out(typed_with_raw: DataFrame, drop_copies: bool = False) -> DataFrame:
    """Typed lines range-partitioned on month, household, file and line, so that each task writes few month folders.

    Only lines that go to the quarantine take their raw text along.  With ``drop_copies`` verbatim
    repeats of a line, which meet in one partition, are kept once without another shuffle.
    """
    raw = [F.when(~F.col("valid"), F.col(f"raw_{c}")).alias(f"raw_{c}") for c in RAW_COLUMNS]
    typed = [c for c in typed_with_raw.columns if not c.startswith("raw_")]
    rows = typed_with_raw.select(*typed, *raw).repartitionByRange("month", *typed[:3])
    return rows.distinct() if drop_copies else rows


def write_ingested(typed_with_raw: DataFrame, typed_path: str, quarantine_path: str, drop_copies: bool = False) -> None:
    """Writes the typed table partitioned by month and the quarantine table.

    The lines are kept (memory, then disk) for the second write instead of being typed twice.
    """
    rows = laid_out(typed_with_raw, drop_copies).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        typed = rows.drop(*(f"raw_{c}" for c in RAW_COLUMNS))
        typed.write.mode("overwrite").partitionBy("month").parquet(typed_path)
        quarantine(rows).write.mode("overwrite").parquet(quarantine_path)
    finally:
        rows.unpersist()


def _line_problems() -> dict[str, tuple[str, Column]]:
    """For each count of ``export_validation``: the column it is about and whether a line's raw text has the problem."""
    date, amount = clean_text("txn_date"), clean_text("amount")
    return {
        "bad_dates": ("txn_date", date.isNotNull() & parse_txn_date("txn_date").isNull()),
        "missing_dates": ("txn_date", date.isNull()),
        "bad_amounts": ("amount", amount.isNotNull() & parse_amount("amount").isNull()),
        "missing_amounts": ("amount", amount.isNull()),
        "missing_merchant": ("merchant", clean_text("merchant").isNull()),
        "missing_account": ("account", clean_text("account").isNull()),
    }


def export_validation(lines: DataFrame, export_files: DataFrame, landing_root: str = LANDING_ROOT) -> DataFrame:
    """One row per landed file: typing problems, repeats, header and snapshot eligibility.

    Lines are reduced to their problems and a hash of their text before any
    shuffle, and meet their file's header only as counts.
    """
    problems = _line_problems()
    # Hashes skip nulls, so each column's text is marked as present or not.
    text = F.xxhash64(*(x for c in RAW_COLUMNS for x in (F.col(c).isNull(), F.col(c))))
    found = lines.select("export_id", "line_no", text.alias("text"), *(p.alias(name) for name, (_, p) in problems.items()))
    once = found.groupBy("export_id", "line_no", "text").agg(
        F.count(F.lit(1)).alias("copies"), *(F.max(name).alias(name) for name in problems)
    )
    per_file = once.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("copies").alias("raw_rows"), *(F.count_if(name).alias(name) for name in problems)
    )

    def count(name: str) -> Column:
        """Lines with the problem; a column that the header lacks is missing on every line."""
        unbound = F.col("lines") if name.startswith("missing") else F.lit(0)
        bound_here = F.array_contains("header", BINDINGS[problems[name][0]][1])
        return F.coalesce(F.when(bound_here, F.col(name)).otherwise(unbound), F.lit(0)).cast("bigint")

    return export_files.join(per_file, "export_id", "left").select(
        "export_id",
        "household_id",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        *(count(name).alias(name) for name in problems),
        F.coalesce(F.col("raw_rows") - F.col("lines"), F.lit(0)).cast("bigint").alias("repeated_lines"),
        F.coalesce(F.array_contains("header", "Original Statement"), F.lit(False)).alias("has_statement"),
        qualifies(landing_root).alias("qualifies"),
        (count("bad_dates") == 0).alias("strict_ok"),
    )
