"""Rule sets compiled to native column expressions.

Each household's rules travel with its rows as arrays (see
``cashloom.operators.profiles``), so classification is a projection over the
joined rows: higher-order functions fold or search the household's own rules
inside generated JVM code, with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cashloom.functions.text import contains_any, in_array

# Category names with a fixed meaning in transfer detection.
CARD_PAYMENT = "Credit Card Payment"
TRANSFER = "Transfer"

# Label of true income whose category is null.
UNCATEGORIZED = "Uncategorized"


def _override_hit(rule: Column, merchant: Column, category: Column) -> Column:
    return F.coalesce(
        F.array_contains(rule["merchants"], merchant) & (category == rule["from_category"]),
        F.lit(False),
    )


def apply_overrides(rules: Column, merchant: Column, category: Column) -> Column:
    """Category after the ordered override rules, each seeing the previous output.

    ``rules`` is an array of structs sorted by priority.  This is a left fold, so
    A to B followed by B to C gives C; a first-match ``CASE`` would not.
    """
    return F.aggregate(
        F.coalesce(rules, F.array()),
        category,
        lambda acc, r: F.when(_override_hit(r, merchant, acc), r["to_category"]).otherwise(acc),
    )


def override_hit_ids(rules: Column, merchant: Column, category: Column) -> Column:
    """Ids of the rules that changed this row, in order, following the same fold."""
    start = F.struct(category.alias("cat"), F.array().cast("array<bigint>").alias("hits"))

    def step(acc, r):
        hit = _override_hit(r, merchant, acc["cat"])
        return F.struct(
            F.when(hit, r["to_category"]).otherwise(acc["cat"]).alias("cat"),
            F.when(hit, F.array_append(acc["hits"], r["rule_id"])).otherwise(acc["hits"]).alias("hits"),
        )

    return F.aggregate(F.coalesce(rules, F.array()), start, step)["hits"]


def is_internal_transfer(
    category: Column,
    merchant: Column,
    statement: Column,
    always_transfer: Column,
    card_keywords: Column,
    transfer_merchants: Column,
    statement_keywords: Column,
) -> Column:
    """Two-valued flag for an outflow that only moves money between own accounts.

    Keywords are used as stored; only the row text is case-folded (merchant to
    lower case for card keywords, statement to upper case for statement
    keywords).  Null text never matches and the result is never null.
    """
    card = (category == CARD_PAYMENT) & contains_any(F.lower(merchant), card_keywords)
    xfer = (category == TRANSFER) & (
        in_array(merchant, transfer_merchants) | contains_any(F.upper(statement), statement_keywords)
    )
    return F.coalesce(in_array(category, always_transfer) | card | xfer, F.lit(False))


def income_rule_matches(rule: Column, statement: Column, merchant: Column) -> Column:
    """A rule's conditions are alternatives; case-sensitive; null text or condition never matches."""
    by_statement = contains_any(statement, rule["statement_contains"])
    by_contains = F.coalesce(merchant.contains(rule["merchant_contains"]), F.lit(False))
    by_exact = F.coalesce(merchant == rule["merchant_exact"], F.lit(False))
    return by_statement | by_contains | by_exact


def first_income_rule(rules: Column, statement: Column, merchant: Column) -> Column:
    """The first rule (array sorted by priority) matching the row, or null."""
    matching = F.filter(F.coalesce(rules, F.array()), lambda r: income_rule_matches(r, statement, merchant))
    return F.try_element_at(matching, F.lit(1))
