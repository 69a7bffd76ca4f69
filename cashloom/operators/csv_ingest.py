"""Typed ledger rows from CSV files held as text, and the files that hold no export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashloom.operators.ingest import RAW_COLUMNS, typed_columns
from cashloom.sources.csv_text import landed_csv, missing_columns

CSV_KEYS = {"export_id": "csv_id", "line_no": "record_no"}


def is_csv() -> Column:
    return F.endswith(F.lower("file_name"), F.lit(".csv"))


def landed_files(files: DataFrame) -> DataFrame:
    """Landed rows of the CSV files in ``files``, with ``export_id`` for their ``csv_id``."""
    return landed_csv(files.where(is_csv()).withColumnRenamed("csv_id", "export_id"))


def csv_ingest(files: DataFrame, keep_raw: bool = False) -> DataFrame:
    """One typed row per data record of each CSV file that has the required columns."""
    rows = landed_files(files).where(F.col("line_no").isNotNull() & (F.size(missing_columns(F.col("header"))) == 0))
    raw = [F.col(c).alias(f"raw_{c}") for c in RAW_COLUMNS] if keep_raw else []
    return rows.select(*typed_columns(), *raw).withColumnsRenamed(CSV_KEYS)


def rejected_files(files: DataFrame) -> DataFrame:
    """CSV files whose header lacks required columns, such as a saved sign-in page, with those columns."""
    return rejected(landed_files(files))


def rejected(rows: DataFrame) -> DataFrame:
    """As ``rejected_files``, from the files' landed rows."""
    rows = rows.where(F.col("line_no").isNull())
    rows = rows.withColumn("missing_columns", missing_columns(F.col("header"))).where(F.size("missing_columns") > 0)
    return rows.select(F.col("export_id").alias("csv_id"), "household_id", "file_path", "missing_columns")

