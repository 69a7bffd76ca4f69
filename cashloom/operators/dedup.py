"""Removal of re-imported lines.

A re-import repeats date, merchant, amount, account and statement (when the
file has a statement column) with another category.  The first line in file
order survives.  Typed values are compared, so date spelling does not matter,
and nulls equal nulls.  Two genuine purchases with equal keys collapse too;
``dedup_losses`` lists them for review.

The survivor is found with a grouped ``min`` over a struct led by the line
number.  That aggregate combines map-side, so a key group holding a large share
of all rows never lands whole in one task, and verbatim repeats of a line fall
out for free (they are equal rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEDUP_KEY = ["txn_ts", "merchant", "amount", "account", "statement"]


def dedup_first(typed: DataFrame) -> DataFrame:
    """Surviving typed lines of each file: smallest ``line_no`` per dedup key.

    Files without a statement column have ``statement`` null on every line, so
    keeping it in the key leaves their key as date, merchant, amount, account.
    Running it twice changes nothing.
    """
    group = ["household_id", "export_id", *DEDUP_KEY]
    rest = [c for c in typed.columns if c not in group and c != "line_no"]
    kept = typed.groupBy(*group).agg(F.min(F.struct("line_no", *rest)).alias("k"))
    return kept.select(*group, "k.*").select(*typed.columns)


def dedup_losses(typed: DataFrame) -> DataFrame:
    """Lines dropped by ``dedup_first`` beside the line kept from their group."""
    group = ["export_id", *DEDUP_KEY]
    lines = typed.select("household_id", "line_no", "category", *group)
    kept = lines.groupBy(*group).agg(F.min(F.struct("line_no", "category")).alias("k"))
    kept = kept.select(
        *[F.col(c).alias(f"g_{c}") for c in group],
        F.col("k.line_no").alias("kept_line_no"),
        F.col("k.category").alias("kept_category"),
    )
    cond = [lines["export_id"] == kept["g_export_id"]] + [
        lines[c].eqNullSafe(kept[f"g_{c}"]) for c in DEDUP_KEY
    ]
    joined = lines.join(kept, cond).where(F.col("line_no") != F.col("kept_line_no"))
    return joined.select(
        "household_id",
        "export_id",
        "line_no",
        "kept_line_no",
        "category",
        "kept_category",
        F.col("category").eqNullSafe(F.col("kept_category")).alias("same_category"),
    )


MERGE_KEY = ["household_id", *DEDUP_KEY]


def merge_exports(typed: DataFrame, ordered_files: DataFrame) -> DataFrame:
    """One history per household from all its qualifying files, newest file first.

    ``typed`` holds typed lines of any files; ``ordered_files`` carries
    ``newest_rank`` per qualifying file.  The first line in (newest file, line
    number) order survives per merge key.
    """
    ranked = typed.join(ordered_files.select("export_id", "newest_rank"), "export_id")
    kept = ranked.groupBy(*MERGE_KEY).agg(
        F.min(F.struct("newest_rank", "line_no", "export_id", "category")).alias("k")
    )
    return kept.select(
        "household_id",
        F.col("k.export_id").alias("export_id"),
        F.col("k.line_no").alias("line_no"),
        "txn_ts",
        "merchant",
        F.col("k.category").alias("category"),
        "account",
        "statement",
        "amount",
    )
