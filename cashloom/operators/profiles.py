"""Per-household rule profiles.

All of a household's settings and rules are gathered into one row of arrays:
tracked accounts and years, override rules and income rules sorted by
priority, and the transfer keyword sets by kind.  Lines then need a single
many-to-one join on ``household_id`` to carry everything classification needs,
and the rules are evaluated as native expressions (``cashloom.functions.rules``).

A profile row is the size of one household's rule set, which is configuration
and does not grow with its transactions.  The profile table grows with the
number of households, so it is joined without a broadcast hint: adaptive
execution broadcasts it when it is small and otherwise splits skewed
households in a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRANSFER_KINDS = {
    "always_transfer_category": "always_transfer",
    "card_keyword": "card_keywords",
    "transfer_merchant": "transfer_merchants",
    "statement_keyword": "statement_keywords",
    "inflow_transfer_category": "inflow_transfer",
}

OVERRIDE_RULE = "struct<priority:int,rule_id:bigint,merchants:array<string>,from_category:string,to_category:string>"
INCOME_RULE = (
    "struct<priority:int,rule_id:bigint,statement_contains:array<string>,merchant_contains:string,"
    "merchant_exact:string,label:string>"
)

PROFILE_COLUMNS = [
    "tracked_accounts",
    "include_years",
    "hidden_income_label",
    "pinned_income_label",
    "override_rules",
    "income_rules",
    *TRANSFER_KINDS.values(),
]


def household_profiles(
    households: DataFrame, override_rules: DataFrame, income_rules: DataFrame, transfer_rules: DataFrame
) -> DataFrame:
    """One row per household with its settings and ordered rule arrays."""
    overrides = override_rules.groupBy("household_id").agg(
        F.array_sort(
            F.collect_list(F.struct("priority", "rule_id", "merchants", "from_category", "to_category"))
        ).alias("override_rules")
    )
    incomes = income_rules.groupBy("household_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct("priority", "rule_id", "statement_contains", "merchant_contains", "merchant_exact", "label")
            )
        ).alias("income_rules")
    )
    transfers = transfer_rules.groupBy("household_id").agg(
        *[
            F.array_sort(F.collect_set(F.when(F.col("kind") == kind, F.col("value")))).alias(name)
            for kind, name in TRANSFER_KINDS.items()
        ]
    )
    empty_str = F.array().cast("array<string>")
    prof = (
        households.select(
            "household_id",
            F.coalesce("tracked_accounts", empty_str).alias("tracked_accounts"),
            F.coalesce("include_years", F.array().cast("array<int>")).alias("include_years"),
            "hidden_income_label",
            "pinned_income_label",
        )
        .join(overrides, "household_id", "left")
        .join(incomes, "household_id", "left")
        .join(transfers, "household_id", "left")
    )
    return prof.select(
        "household_id",
        "tracked_accounts",
        "include_years",
        "hidden_income_label",
        "pinned_income_label",
        F.coalesce("override_rules", F.array().cast(f"array<{OVERRIDE_RULE}>")).alias("override_rules"),
        F.coalesce("income_rules", F.array().cast(f"array<{INCOME_RULE}>")).alias("income_rules"),
        *[F.coalesce(name, empty_str).alias(name) for name in TRANSFER_KINDS.values()],
    )
