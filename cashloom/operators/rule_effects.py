"""What each household rule changes in the ledger.

A rule can only change lines that it decides on: an override that rewrote the category, the first
matching income rule, a transfer setting that matches.  Each such line is classified once more without
the rule.  Lines that the rule never touches can still change, because a category counts refunds only
while it has an outflow; they are found from counts of outflows and of such inflows per category, so
no household's ledger is built again for each of its rules.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashloom.functions.money import MONEY
from cashloom.functions.rules import (
    CARD_PAYMENT,
    TRANSFER,
    UNCATEGORIZED,
    apply_overrides,
    first_income_rule,
    is_internal_transfer,
    override_hit_ids,
)
from cashloom.functions.text import in_array
from cashloom.operators.profiles import TRANSFER_KINDS

RULE = ["household_id", "rule_table", "rule_id"]
CHANGES = ["changed_lines", "expenses_change", "income_change", "transfers_change"]


def transfer_settings(transfer_rules: DataFrame) -> DataFrame:
    """(household_id, settings): the transfer rules that no other rule of the household repeats."""
    single = transfer_rules.groupBy("household_id", "kind", "value").agg(F.min("rule_id").alias("rule_id"), F.count("*").alias("n"))
    setting = F.struct("kind", "value", "rule_id")
    return single.where("n = 1").groupBy("household_id").agg(F.collect_list(setting).alias("settings"))


def _matches(setting: Column) -> Column:
    """Whether a transfer setting helps to decide on the line."""
    kind, value = setting["kind"], setting["value"]
    category, merchant, inflow = F.col("category"), F.col("merchant"), F.col("amount") > 0
    matches = (
        F.when(kind == "inflow_transfer_category", inflow & (category == value))
        .when(inflow, False)
        .when(kind == "always_transfer_category", category == value)
        .when(kind == "card_keyword", (category == CARD_PAYMENT) & F.lower(merchant).contains(value))
        .when(kind == "transfer_merchant", (category == TRANSFER) & (merchant == value))
        .when(kind == "statement_keyword", (category == TRANSFER) & F.upper("statement").contains(value))
    )
    return F.coalesce(matches, F.lit(False))


def lines_without_rule(ledger: DataFrame, profiles: DataFrame, transfer_rules: DataFrame) -> DataFrame:
    """Each ledger line once for every rule that decides on it, with what it would be without that rule.

    ``new_category``, ``new_transfer``, ``new_label`` and ``new_inflow_transfer`` leave open only whether
    an inflow is a refund.  An override hidden by a later change of the category is given too, since
    other lines' refunds may depend on it.
    """
    rows = ledger.withColumnRenamed("rule_id", "label_rule").join(profiles, "household_id").join(transfer_settings(transfer_rules), "household_id", "left")
    kinds = "struct<rule_table:string,rule_id:bigint,kind:string,value:string>"

    def rule(table: str, rule_id: Column, kind: Column, value: Column) -> Column:
        return F.struct(F.lit(table), rule_id, kind, value).cast(kinds)

    none = F.lit(None).cast("string")
    hits = override_hit_ids(F.col("override_rules"), F.col("merchant"), F.col("original_category"))
    deciding = F.concat(
        F.transform(hits, lambda rule_id: rule("override_rules", rule_id, none, none)),
        F.when(F.col("label_rule").isNotNull(), F.array(rule("income_rules", F.col("label_rule"), none, none))).otherwise(
            F.array().cast(f"array<{kinds}>")
        ),
        F.transform(
            F.filter(F.coalesce("settings", F.array()), _matches),
            lambda s: rule("transfer_rules", s["rule_id"], s["kind"], s["value"]),
        ),
    )
    rows = rows.withColumn("without", F.explode(deciding))
    without = F.col("without")

    def others(rules: str) -> Column:
        return F.filter(rules, lambda r: (without["rule_table"] != rules) | (r["rule_id"] != without["rule_id"]))

    def other_values(kind: str) -> Column:
        removed = F.coalesce(without["kind"] == kind, F.lit(False))
        return F.filter(TRANSFER_KINDS[kind], lambda v: ~(removed & (v == without["value"])))

    rows = rows.withColumn("new_category", apply_overrides(others("override_rules"), F.col("merchant"), F.col("original_category")))
    outflow_kinds = ["always_transfer_category", "card_keyword", "transfer_merchant", "statement_keyword"]
    transfer = is_internal_transfer(F.col("new_category"), F.col("merchant"), F.col("statement"), *map(other_values, outflow_kinds))
    return rows.select(
        "household_id",
        "without.rule_table",
        "without.rule_id",
        "amount",
        "category",
        "flow",
        "income_source",
        _open("label_rule").alias("open"),
        "new_category",
        transfer.alias("new_transfer"),
        first_income_rule(others("income_rules"), F.col("statement"), F.col("merchant"))["label"].alias("new_label"),
        in_array(F.col("new_category"), other_values("inflow_transfer_category")).alias("new_inflow_transfer"),
    )


def _open(label_rule: str) -> Column:
    """Whether a line's flow hangs on the outflows of its category."""
    return (F.col("flow") == "refund") | ((F.col("flow") == "income") & F.col(label_rule).isNull())


def _change(flow: Column, new_flow: Column, *flows: str, sign: int = 1) -> Column:
    """Part of the amount that the flows gain with the rule."""
    return (flow.isin(*flows).cast("int") - new_flow.isin(*flows).cast("int")) * F.col("amount") * sign


def rule_effects(without_rule: DataFrame, ledger: DataFrame, rules: dict[str, DataFrame]) -> DataFrame:
    """One row per rule: ledger lines it changes, and its effect on total expenses, income and transfers.

    ``without_rule`` comes from ``lines_without_rule`` and is read several times, so store it first;
    ``rules`` holds the three rule tables by name.  Rules without effect have zeros.
    """
    of_category = ["household_id", "category"]
    outflows = ledger.where("amount < 0").groupBy(*of_category).agg(F.count("*").alias("outflows"))
    # How many outflows each category would gain or lose without a rule.
    moved = without_rule.where("amount < 0 and not (category <=> new_category)")
    moves = moved.select(*RULE, F.explode(F.array(
        F.struct(F.col("category"), F.lit(-1).alias("n")), F.struct(F.col("new_category").alias("category"), F.lit(1).alias("n"))
    )).alias("m")).groupBy(*RULE, "m.category").agg(F.sum("m.n").alias("moved"))

    after = without_rule.join(outflows.withColumnRenamed("category", "new_category"), ["household_id", "new_category"], "left")
    after = after.join(moves.withColumnRenamed("category", "new_category"), [*RULE, "new_category"], "left")
    spending = F.coalesce("outflows", F.lit(0)) + F.coalesce("moved", F.lit(0)) > 0
    label, amount = F.col("new_label"), F.col("amount")
    new_flow = (
        F.when(amount.isNull() | (amount == 0), "ignored")
        .when(amount < 0, F.when(F.col("new_transfer"), "transfer_out").otherwise("expense"))
        .when(label.isNotNull(), "income")
        .when(F.col("new_inflow_transfer"), "transfer_in")
        .when(spending, "refund")
        .otherwise("income")
    )
    source = F.when(F.col("new_flow") == "income", F.coalesce(label, "new_category", F.lit(UNCATEGORIZED)))
    after = after.withColumn("new_flow", new_flow).withColumn("new_source", source)
    pairs = [("category", "new_category"), ("flow", "new_flow"), ("income_source", "new_source")]
    same = reduce(Column.__and__, (F.col(old).eqNullSafe(F.col(new)) for old, new in pairs))
    old_flow, new_flow = F.col("flow"), F.col("new_flow")
    direct = after.where(~same).select(
        *RULE,
        F.lit(1).alias("changed_lines"),
        _change(old_flow, new_flow, "expense", "refund", sign=-1).alias("expenses_change"),
        _change(old_flow, new_flow, "income").alias("income_change"),
        _change(old_flow, new_flow, "transfer_in").alias("transfers_change"),
    )

    # Categories that start or stop to count refunds, and their inflows that the rule does not decide on.
    turned = moves.join(outflows, of_category, "left").withColumn("before", F.coalesce("outflows", F.lit(0)))
    turned = turned.where((F.col("before") > 0) != (F.col("before") + F.col("moved") > 0))
    totals = [F.count("*").alias("n"), F.sum("amount").alias("total")]
    hanging = ledger.where(_open("rule_id")).groupBy(*of_category).agg(*totals)
    decided = without_rule.where("open").groupBy(*RULE, "category").agg(*(t.alias(f"own_{k}") for k, t in enumerate(totals)))
    turned = turned.join(hanging, of_category).join(decided, [*RULE, "category"], "left")
    lines = F.col("n") - F.coalesce("own_0", F.lit(0))
    money = (F.col("total") - F.coalesce("own_1", F.lit(0))) * F.when(F.col("before") > 0, -1).otherwise(1)
    indirect = turned.select(
        *RULE, lines.alias("changed_lines"), money.alias("expenses_change"), money.alias("income_change"),
        F.lit(0).alias("transfers_change"),
    )

    effects = direct.unionByName(indirect).groupBy(*RULE).agg(*(F.sum(c).alias(c) for c in CHANGES))
    every = [df.select("household_id", F.lit(name).alias("rule_table"), "rule_id") for name, df in rules.items()]
    out = reduce(DataFrame.unionByName, every).join(effects, RULE, "left")
    kinds = dict(zip(CHANGES, ["bigint", MONEY, MONEY, MONEY]))
    values = [F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in kinds.items()]
    return out.select("rule_table", "rule_id", "household_id", *values)
