"""What missing tracked accounts were renamed to, and what the reports lack until the account list is corrected.

The corrected ledger is not built again.  Tracking one more account adds that account's lines; beside them
only true income can change, where an added outflow makes its category a spending category and the
category's inflows refunds.  So the added lines are classified alone, and the ledger takes part as its
income per category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashloom.functions.money import MONEY, money_sum
from cashloom.operators.classify import (
    LABEL_PROFILE,
    SPEND_FLOWS,
    assign_flows,
    attach_profiles,
    correct_lines,
    expense_categories,
    with_inflow_labels,
)

TRIAL = ("household_id", "missing_account")


def account_stem(account: str | Column) -> Column:
    """The account name without a closing part in parentheses, such as a card number, and white space at the end."""
    return F.regexp_replace(account, r"\s*(\([^()]*\)\s*)?\z", "")


def renamed_accounts(missing: DataFrame, profiles: DataFrame) -> DataFrame:
    """(household_id, missing_account, renamed_to) where exactly one untracked account has the missing name's stem."""
    tracked = profiles.select("household_id", F.explode("tracked_accounts").alias("renamed_to"))
    seen = missing.select("household_id", F.explode("available").alias("renamed_to")).distinct()
    free = seen.join(tracked, ["household_id", "renamed_to"], "left_anti").withColumn("stem", account_stem("renamed_to"))
    names = missing.select("household_id", F.col("account").alias("missing_account"), account_stem("account").alias("stem"))
    fits = names.join(free, ["household_id", "stem"]).groupBy(*TRIAL)
    return fits.agg(F.count("*").alias("n"), F.min("renamed_to").alias("renamed_to")).where("n = 1").drop("n")


def added_lines(deduped: DataFrame, corrected: DataFrame, profiles: DataFrame, renames: DataFrame) -> DataFrame:
    """The classified lines that each rename adds to the ledger."""
    found = renames.groupBy("household_id").agg(F.collect_set("renamed_to").alias("tracked_accounts"))
    lines = deduped.join(renames.withColumnRenamed("renamed_to", "account"), ["household_id", "account"])
    added = correct_lines(lines, profiles.drop("tracked_accounts").join(found, "household_id"))
    known = renames.select(*TRIAL).join(expense_categories(corrected), "household_id")
    spent = known.select(*TRIAL, "category").union(expense_categories(added, TRIAL)).distinct()
    return assign_flows(with_inflow_labels(attach_profiles(added, profiles.select(*LABEL_PROFILE)), spent, TRIAL))


def account_renames(
    missing: DataFrame, deduped: DataFrame, corrected: DataFrame, ledger: DataFrame, profiles: DataFrame
) -> DataFrame:
    """One row per missing account: its new name, or null, and what tracking that name would change.

    Each name is tried alone.  ``missing`` comes from ``missing_accounts``; the other tables are the
    stages of the ledger's build.
    """
    renames = renamed_accounts(missing, profiles)
    added = added_lines(deduped, corrected, profiles, renames)

    def total(value: str, *flows: str) -> Column:
        return money_sum(F.when(F.col("flow").isin(*flows), F.col(value)))

    gains = added.groupBy(*TRIAL).agg(
        F.count("*").alias("lines"),
        total("spend", *SPEND_FLOWS).alias("spend"),
        total("amount", "income").alias("income"),
        total("amount", "transfer_in").alias("transfers"),
    )
    # Income by a rule stays income; the rest becomes refunds when its category is spent in for the first time.
    by_category = ledger.where("flow = 'income' and rule_id is null and category is not null")
    by_category = by_category.groupBy("household_id", "category").agg(money_sum("amount").alias("amount"))
    turned = expense_categories(added, TRIAL).join(by_category, ["household_id", "category"])
    turned = turned.groupBy(*TRIAL).agg(money_sum("amount").alias("refunds"))

    out = missing.select("household_id", F.col("account").alias("missing_account")).join(renames, [*TRIAL], "left")
    out = out.join(gains, [*TRIAL], "left").join(turned, [*TRIAL], "left")
    return out.select(
        "household_id",
        F.col("missing_account").alias("account"),
        "renamed_to",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("added_lines"),
        *(
            F.coalesce(change, F.lit(0)).cast(MONEY).alias(name)
            for name, change in {
                "expenses_change": F.col("spend") - F.coalesce("refunds", F.lit(0)),
                "income_change": F.col("income") - F.coalesce("refunds", F.lit(0)),
                "transfers_change": F.col("transfers"),
            }.items()
        ),
    )
