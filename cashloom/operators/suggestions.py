"""Category override rules that a household may want, learned from how most households file a merchant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashloom.functions.money import money_sum
from cashloom.operators.classify import SPEND_FLOWS


def override_suggestions(ledger: DataFrame) -> DataFrame:
    """Categories that differ from the merchant's usual one, with the rows and spend a rule would move.

    Each household votes once per merchant, for the category of most of its spending rows there; the
    merchant's usual category has the most votes.  Ties go to the smaller name.  Rows are counted per
    household, merchant and category first, so a busy merchant is as cheap as any other.
    """
    spending = F.col("flow").isin(*SPEND_FLOWS) & F.col("merchant").isNotNull() & F.col("category").isNotNull()
    filed = ledger.where(spending).groupBy("household_id", "merchant", "category").agg(
        F.count("*").alias("rows"), money_sum("spend").alias("spend")
    )

    def most(count: str) -> Column:
        """The category with the greatest ``count`` of a group, with that count negated."""
        return F.min(F.struct((-F.col(count)).alias("count"), "category"))

    ballots = filed.groupBy("household_id", "merchant").agg(most("rows")["category"].alias("category"))
    votes = ballots.groupBy("merchant", "category").agg(F.count("*").alias("votes"))
    usual = votes.groupBy("merchant").agg(most("votes").alias("usual"), F.sum("votes").alias("voters"))
    return filed.join(usual, "merchant").where(F.col("category") != F.col("usual.category")).select(
        "household_id",
        "merchant",
        F.col("category").alias("from_category"),
        F.col("usual.category").alias("to_category"),
        "rows",
        "spend",
        (-F.col("usual.count")).alias("votes"),
        "voters",
    )
