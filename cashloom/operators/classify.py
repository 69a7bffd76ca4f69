"""Classification of snapshot lines into flows.

Stage order matters and is fixed: scope, category overrides, transfer
detection, then inflow labels.  Overrides change what counts as a transfer or
a refund, and the refund test needs the whole snapshot's outflow categories.

Every function takes and returns a DataFrame keyed by (export_id, line_no);
household settings are the profile columns attached by ``attach_profiles``.
The expense categories are grouped by ``keys``: the household for one ledger
per household, whatever files its lines come from, or the household and export
to classify every file of a household side by side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashloom.functions.dates import month_key
from cashloom.functions.rules import (
    UNCATEGORIZED,
    apply_overrides,
    first_income_rule,
    is_internal_transfer,
    override_hit_ids,
)
from cashloom.functions.text import in_array
from cashloom.operators.profiles import PROFILE_COLUMNS

LEDGER_KEY = ("household_id",)

FLOWS = ("expense", "refund", "income", "transfer_in", "transfer_out", "ignored")
SPEND_FLOWS = ("expense", "refund")

LEDGER_COLUMNS = [
    "household_id",
    "export_id",
    "line_no",
    "txn_ts",
    "month",
    "merchant",
    "category",
    "account",
    "statement",
    "amount",
    "flow",
    "spend",
    "income_source",
]


def attach_profiles(lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Many-to-one join of lines to their household's profile."""
    return lines.join(profiles, "household_id", "left")


def in_scope() -> Column:
    """Whether a line is in a tracked account (exact text) and an included calendar year.

    Null time stamps or accounts fail; an empty tracked list keeps nothing.
    """
    in_years = F.coalesce(F.array_contains("include_years", F.year("txn_ts")), F.lit(False))
    in_accounts = in_array(F.col("account"), F.col("tracked_accounts"))
    return F.col("txn_ts").isNotNull() & in_years & in_accounts


def scope_filter(lines: DataFrame) -> DataFrame:
    """The lines in scope."""
    return lines.where(in_scope())


def category_overrides(scoped: DataFrame) -> DataFrame:
    """Adds ``original_category`` and replaces ``category`` by the ordered override fold."""
    return scoped.withColumn("original_category", F.col("category")).withColumn(
        "category", apply_overrides(F.col("override_rules"), F.col("merchant"), F.col("category"))
    )


def override_hits(scoped: DataFrame, profiles: DataFrame) -> DataFrame:
    """(household_id, rule_id, hits) for every override rule that changed at least one line.

    What a rule changes depends on merchant and category alone, so lines are counted by them before they meet the rules.
    """
    pairs = scoped.groupBy("household_id", "merchant", "category").agg(F.count(F.lit(1)).alias("lines"))
    hits = attach_profiles(pairs, profiles.select("household_id", "override_rules")).select(
        "household_id",
        "lines",
        F.explode(override_hit_ids(F.col("override_rules"), F.col("merchant"), F.col("category"))).alias("rule_id"),
    )
    return hits.groupBy("household_id", "rule_id").agg(F.sum("lines").alias("hits"))


def with_transfer_flag(overridden: DataFrame) -> DataFrame:
    """``is_transfer`` for outflows (never null); null for other lines."""
    flag = is_internal_transfer(
        F.col("category"),
        F.col("merchant"),
        F.col("statement"),
        F.col("always_transfer"),
        F.col("card_keywords"),
        F.col("transfer_merchants"),
        F.col("statement_keywords"),
    )
    return overridden.withColumn("is_transfer", F.when(F.col("amount") < 0, flag))


def expense_categories(overridden: DataFrame, keys: Sequence[str] = LEDGER_KEY) -> DataFrame:
    """Distinct non-null categories with an outflow, per ledger, transfers included."""
    return (
        overridden.where((F.col("amount") < 0) & F.col("category").isNotNull())
        .select(*keys, "category")
        .distinct()
    )


def with_inflow_labels(flagged: DataFrame, spend_categories: DataFrame, keys: Sequence[str] = LEDGER_KEY) -> DataFrame:
    """Adds ``inflow_flow``, ``income_source`` and ``rule_id`` for inflows.

    Precedence: the first matching income rule, then an incoming-transfer
    category, then a spending category of the same ledger (a refund), then
    true income labelled by its category.  The spending-category lookup is a
    join on the ledger and category against a table with one row per
    category, so it never gathers a category's rows in one place.
    """
    marked = spend_categories.withColumn("is_spend_category", F.lit(True))
    joined = flagged.join(marked, [*keys, "category"], "left")
    rule = first_income_rule(F.col("income_rules"), F.col("statement"), F.col("merchant"))
    inflow = F.coalesce(F.col("amount") > 0, F.lit(False))
    flow = (
        F.when(~inflow, F.lit(None).cast("string"))
        .when(rule.isNotNull(), "income")
        .when(in_array(F.col("category"), F.col("inflow_transfer")), "transfer_in")
        .when(F.coalesce(F.col("is_spend_category"), F.lit(False)), "refund")
        .otherwise("income")
    )
    source = F.when(rule.isNotNull(), rule["label"]).otherwise(F.coalesce(F.col("category"), F.lit(UNCATEGORIZED)))
    return (
        joined.withColumn("_rule", F.when(inflow, rule))
        .withColumn("inflow_flow", flow)
        .withColumn("income_source", F.when(F.col("inflow_flow") == "income", source))
        .withColumn("rule_id", F.col("_rule.rule_id"))
        .drop("_rule", "is_spend_category")
    )


def assign_flows(labelled: DataFrame) -> DataFrame:
    """Final ``flow``, ``spend`` (minus amount for expense and refund) and ``month``."""
    amount = F.col("amount")
    flow = (
        F.when(amount.isNull() | (amount == 0), "ignored")
        .when(amount < 0, F.when(F.col("is_transfer"), "transfer_out").otherwise("expense"))
        .otherwise(F.col("inflow_flow"))
    )
    return (
        labelled.withColumn("flow", flow)
        .withColumn("spend", F.when(F.col("flow").isin(*SPEND_FLOWS), -amount))
        .withColumn("income_source", F.when(F.col("flow") == "income", F.col("income_source")))
        .withColumn("month", month_key("txn_ts"))
    )


CORRECTION_PROFILE = [
    "household_id",
    "tracked_accounts",
    "include_years",
    "override_rules",
    "always_transfer",
    "card_keywords",
    "transfer_merchants",
    "statement_keywords",
]
MARKS = ("in_scope", "corrected_category", "is_transfer")
LABEL_PROFILE = ["household_id", "income_rules", "inflow_transfer"]


def mark_lines(deduped: DataFrame, profiles: DataFrame, on: str = "household_id") -> DataFrame:
    """First pass: every line with ``in_scope`` and what the corrections make of it.

    One join with the scope, override and transfer parts of the profile; the
    rule arrays are dropped again so the stored result stays narrow.  ``on``
    names the key by which the profiles are given: the household, or the file.
    """
    rows = deduped.join(profiles.select(on, *CORRECTION_PROFILE[1:]), on, "left").withColumn("in_scope", in_scope())
    rows = with_transfer_flag(category_overrides(rows))
    return rows.select(
        *(F.col("original_category").alias(c) if c == "category" else c for c in deduped.columns),
        "in_scope",
        F.when(F.col("in_scope"), F.col("category")).alias("corrected_category"),
        F.when(F.col("in_scope"), F.col("is_transfer")).alias("is_transfer"),
    )


def corrected_lines(marked: DataFrame) -> DataFrame:
    """The lines in scope with ``original_category``, corrected ``category`` and ``is_transfer``."""
    columns = [c for c in marked.columns if c not in MARKS]
    return marked.where("in_scope").select(
        *(F.col("corrected_category").alias(c) if c == "category" else c for c in columns),
        F.col("category").alias("original_category"),
        "is_transfer",
    )


def correct_lines(deduped: DataFrame, profiles: DataFrame) -> DataFrame:
    """The corrected lines in scope, straight from the de-duplicated ones."""
    return corrected_lines(mark_lines(deduped, profiles))


def label_lines(corrected: DataFrame, profiles: DataFrame, keys: Sequence[str] = LEDGER_KEY) -> DataFrame:
    """Second pass: flows of the corrected lines.

    The spending categories are aggregated from the corrected lines, and only
    inflows are joined with the income part of the profile and with those
    categories; outflows and ignored lines pass straight through.
    """
    cats = expense_categories(corrected, keys)
    is_inflow = F.coalesce(F.col("amount") > 0, F.lit(False))
    inflows = attach_profiles(corrected.where(is_inflow), profiles.select(*LABEL_PROFILE))
    labelled = with_inflow_labels(inflows, cats, keys).drop(*LABEL_PROFILE[1:])
    rest = corrected.where(~is_inflow).select(
        "*",
        F.lit(None).cast("string").alias("inflow_flow"),
        F.lit(None).cast("string").alias("income_source"),
        F.lit(None).cast("bigint").alias("rule_id"),
    )
    both = labelled.unionByName(rest)
    return assign_flows(both).select(*LEDGER_COLUMNS, "original_category", "is_transfer", "rule_id")


def classify(deduped: DataFrame, profiles: DataFrame) -> DataFrame:
    """The classified ledger with audit columns, from de-duplicated snapshot lines.

    Extra columns beyond ``LEDGER_COLUMNS``: ``original_category``,
    ``is_transfer`` and ``rule_id``, so audits read the same stored table.
    """
    return label_lines(correct_lines(deduped, profiles), profiles)


__all__ = [
    "FLOWS",
    "LEDGER_COLUMNS",
    "PROFILE_COLUMNS",
    "SPEND_FLOWS",
    "assign_flows",
    "attach_profiles",
    "category_overrides",
    "classify",
    "correct_lines",
    "corrected_lines",
    "in_scope",
    "label_lines",
    "mark_lines",
    "expense_categories",
    "override_hits",
    "scope_filter",
    "with_inflow_labels",
    "with_transfer_flag",
]
