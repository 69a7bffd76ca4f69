"""Which landed file is a household's snapshot.

A file qualifies as a transaction export when it sits directly in the
household's landing folder, its name ends with ``.csv`` (case matters) and its
lower-cased name contains ``transaction``.  Partial downloads (``.part``),
upper-case ``.CSV`` copies, archive sub-folders and renamed copies therefore
never become a snapshot.  The newest qualifying file by modification time wins;
a tie goes to the greater path, then to the greater export id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LANDING_ROOT = "/landing"

# Columns that order a household's qualifying files, oldest first.
SNAPSHOT_ORDER = ("modified_ts", "file_path", "export_id")


def qualifies(landing_root: str = LANDING_ROOT) -> Column:
    """Boolean column over ``export_files`` rows: the file may serve as a snapshot."""
    folder = F.concat(F.lit(landing_root.rstrip("/") + "/"), F.col("household_id").cast("string"), F.lit("/"))
    rest = F.substr(F.col("file_path"), F.length(folder) + 1)
    return F.coalesce(
        F.startswith(F.col("file_path"), folder)
        & (F.length(rest) > 0)
        & ~rest.contains("/")
        & F.endswith(F.col("file_name"), F.lit(".csv"))
        & F.lower(F.col("file_name")).contains("transaction"),
        F.lit(False),
    )


def qualifying_files(export_files: DataFrame, landing_root: str = LANDING_ROOT) -> DataFrame:
    return export_files.where(qualifies(landing_root))


def latest_snapshot(export_files: DataFrame, landing_root: str = LANDING_ROOT) -> DataFrame:
    """One row per household with a qualifying file: the chosen file.

    A max-of-struct aggregate per household (partial aggregation before the
    shuffle), so no household's files are ever sorted in one place.
    """
    best = (
        qualifying_files(export_files, landing_root)
        .groupBy("household_id")
        .agg(F.max(F.struct(*SNAPSHOT_ORDER)).alias("f"))
    )
    return best.select(
        "household_id",
        F.col("f.export_id").alias("export_id"),
        F.col("f.file_path").alias("file_path"),
        F.col("f.modified_ts").alias("modified_ts"),
    )


def ordered_files(export_files: DataFrame, landing_root: str = LANDING_ROOT) -> DataFrame:
    """Qualifying files with ``file_seq`` (1 = oldest) and ``newest_rank`` (1 = newest).

    The window runs over file metadata only (a few rows per household), never
    over lines.
    """
    w = Window.partitionBy("household_id").orderBy(*SNAPSHOT_ORDER)
    wd = Window.partitionBy("household_id").orderBy(*[F.desc(c) for c in SNAPSHOT_ORDER])
    return (
        qualifying_files(export_files, landing_root)
        .withColumn("file_seq", F.row_number().over(w))
        .withColumn("newest_rank", F.row_number().over(wd))
    )


def latest_and_previous(export_files: DataFrame, landing_root: str = LANDING_ROOT) -> DataFrame:
    """Per household: the snapshot file and the qualifying file just before it (null when none)."""
    files = ordered_files(export_files, landing_root).where(F.col("newest_rank") <= 2)
    cols = ["export_id", "file_path", "modified_ts", "header"]
    new = files.where(F.col("newest_rank") == 1).select("household_id", *[F.col(c).alias(f"new_{c}") for c in cols])
    old = files.where(F.col("newest_rank") == 2).select("household_id", *[F.col(c).alias(f"prev_{c}") for c in cols])
    return new.join(old, "household_id", "left")
