"""Data-quality findings of a build: missing accounts, stage counts, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashloom.functions.money import MONEY, money_sum
from cashloom.operators.classify import FLOWS


def missing_accounts(deduped: DataFrame, snapshots: DataFrame, profiles: DataFrame) -> DataFrame:
    """Tracked accounts that no de-duplicated snapshot line uses, with the accounts that do.

    Checked before the year filter.  The available list per household is built
    from distinct (household, account) pairs, so its size is the number of
    accounts, not of lines.
    """
    pairs = deduped.where(F.col("account").isNotNull()).select("household_id", "account").distinct()
    available = pairs.groupBy("household_id").agg(F.array_sort(F.collect_list("account")).alias("available"))
    tracked = (
        snapshots.select("household_id")
        .join(profiles.select("household_id", "tracked_accounts"), "household_id")
        .select("household_id", F.explode("tracked_accounts").alias("account"))
        .distinct()
    )
    missing = tracked.join(pairs, ["household_id", "account"], "left_anti")
    return missing.join(available, "household_id", "left").select(
        "household_id",
        "account",
        F.coalesce("available", F.array().cast("array<string>")).alias("available"),
    )


def override_counts(hits: DataFrame, override_rules: DataFrame) -> DataFrame:
    """Rules with at least one hit, with their priority."""
    return hits.join(override_rules.select("rule_id", "priority"), "rule_id").select(
        "household_id", "rule_id", "priority", F.col("hits").cast("bigint")
    )


def stage_counts(
    snapshot_lines: DataFrame | None, deduped: DataFrame, ledger: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Row counts after each build stage per household with a snapshot.

    Without ``snapshot_lines`` there is no ``rows_read``, and the exports need not be read again.
    """
    out = snapshots.select("household_id")
    if snapshot_lines is not None:
        read = snapshot_lines.select("household_id", "line_no").distinct()
        out = out.join(read.groupBy("household_id").agg(F.count(F.lit(1)).alias("rows_read")), "household_id", "left")
    kept = deduped.groupBy("household_id").agg(F.count(F.lit(1)).alias("rows_after_dedup"))
    flows = ledger.groupBy("household_id").agg(
        F.count(F.lit(1)).alias("rows_in_scope"),
        (F.count(F.lit(1)) == 0).alias("empty_scope"),
        F.count_if(F.col("flow").isin("expense", "refund")).alias("spend_rows"),
        F.count_if(F.col("flow") == "income").alias("income_rows"),
        F.count_if(F.col("flow") == "transfer_in").alias("transfer_in_rows"),
        F.count_if(F.col("flow") == "transfer_out").alias("transfer_out_rows"),
        F.count_if(F.col("flow") == "ignored").alias("ignored_rows"),
    )
    out = out.join(kept, "household_id", "left").join(flows, "household_id", "left")
    # Households without a line in scope have no row in ``flows``.
    filled = {"empty_scope": F.coalesce("empty_scope", F.lit(True))}
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) if c not in filled else filled[c].alias(c) for c in out.columns[1:]]
    return out.select("household_id", *counts)


def ledger_reconciliation(ledger: DataFrame) -> DataFrame:
    """Per household and month: every line in one flow, and flow sums adding up to the total."""
    by_flow = [
        money_sum(F.when(F.col("flow") == f, F.col("amount"))).alias(f"{f}_amount") for f in FLOWS[:5]
    ]
    out = ledger.groupBy("household_id", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        money_sum("amount").alias("amount_total"),
        *by_flow,
        F.count_if(F.col("flow") == "ignored").alias("ignored_rows"),
    )
    parts = sum((F.col(f"{f}_amount") for f in FLOWS[1:5]), F.col(f"{FLOWS[0]}_amount"))
    return out.select(
        "household_id",
        "month",
        F.col("rows").cast("bigint"),
        "amount_total",
        *[f"{f}_amount" for f in FLOWS[:5]],
        F.col("ignored_rows").cast("bigint"),
        (parts.cast(MONEY) == F.col("amount_total")).alias("balanced"),
    )


def check_findings(stages: DataFrame, missing: DataFrame, overrides: DataFrame) -> DataFrame:
    """One row per household with a snapshot: the dry run's findings."""
    miss = missing.groupBy("household_id").agg(F.array_sort(F.collect_list("account")).alias("missing_accounts"))
    hits = overrides.groupBy("household_id").agg(F.sum("hits").alias("override_hits"))
    out = stages.select("household_id", "rows_after_dedup", "rows_in_scope", "empty_scope")
    out = out.join(miss, "household_id", "left").join(hits, "household_id", "left")
    return out.select(
        "household_id",
        "rows_after_dedup",
        "rows_in_scope",
        "empty_scope",
        F.coalesce("missing_accounts", F.array().cast("array<string>")).alias("missing_accounts"),
        F.coalesce("override_hits", F.lit(0)).cast("bigint").alias("override_hits"),
    )
