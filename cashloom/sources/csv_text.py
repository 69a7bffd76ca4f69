"""CSV exports held as text, one row per file, read into the landed-table layout.

A file's text is cut into records by a pattern that follows quotes, so line breaks inside quoted
fields end no record, and each record into fields the same way.  Columns are found by header name,
wherever they stand and however many others a file has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# CSV header name -> export_lines column.
HEADER_COLUMNS = {
    "Date": "txn_date",
    "Merchant": "merchant",
    "Category": "category",
    "Account": "account",
    "Original Statement": "original_statement",
    "Notes": "notes",
    "Amount": "amount",
    "Tags": "tags",
}
REQUIRED_COLUMNS = ["Date", "Merchant", "Category", "Account", "Amount"]

# A field is an optional quoted part and whatever follows it up to a comma or a line end.  No part
# gives characters back, so long fields and records are matched without deep calls.
QUOTED = '"(?:[^"]++|"")*+"?+'
FIELD = rf"(?:{QUOTED})?+(?:[^,\r\n]++|\r(?!\n|\z))*+"
RECORD = rf"{FIELD}(?:,{FIELD})*+"


def records(text: Column) -> Column:
    """The records of a CSV text, its header first; empty lines and a leading byte order mark are left out."""
    text = F.regexp_replace(text, "^﻿", "")
    return F.filter(F.regexp_extract_all(text, F.lit(RECORD), F.lit(0)), lambda record: record != "")


def fields(record: Column) -> Column:
    """The fields of a record without their quotes; quoting a field changes nothing, and spaces stay."""

    def bare(field: Column) -> Column:
        unquoted = F.replace(F.regexp_replace(field, '^"((?:[^"]++|"")*+)"?+', "$1"), F.lit('""'), F.lit('"'))
        return F.when(F.startswith(field, F.lit('"')), unquoted).otherwise(field)

    return F.transform(F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({FIELD}),"), F.lit(1)), bare)


def missing_columns(header: Column) -> Column:
    """Required columns that a header lacks; a file with any is no export and is rejected."""
    return F.array_except(F.array(*map(F.lit, REQUIRED_COLUMNS)), header)


def landed_csv(files: DataFrame) -> DataFrame:
    """Landed rows of ``files``, which hold each file's text in ``content`` beside its other columns.

    Each file gives one row with a null ``line_no`` and one for each data record, numbered from 1, with
    the file's ``header`` and the cells by their export_lines names.  A column that the header lacks and
    a record's missing last fields are null; of repeated header names the first counts.
    """
    kept = [c for c in files.columns if c != "content"]
    split = files.select(*kept, records(F.col("content")).alias("records"))
    header = F.coalesce(fields(F.try_element_at("records", F.lit(1))), F.array().cast("array<string>"))
    rows = split.withColumn("header", header).select(*kept, "header", F.posexplode_outer("records").alias("record_no", "record"))
    rows = rows.withColumn("cells", F.when(F.col("record_no") > 0, fields(F.col("record"))))

    def cell(name: str) -> Column:
        place = F.array_position("header", F.lit(name)).cast("int")
        return F.when(place > 0, F.try_element_at("cells", place))

    line_no = F.when(F.col("record_no") > 0, F.col("record_no").cast("bigint")).alias("line_no")
    return rows.select(*kept, "header", line_no, *(cell(name).alias(c) for name, c in HEADER_COLUMNS.items()))
