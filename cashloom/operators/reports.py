"""The seven report result sets and the pre-aggregates they are derived from.

Everything except the two transaction lists is derived from ``flow_cube``, one
row per (household, month, flow, category, income source).  The cube is a few
rows per household and month however many transactions there are, so ranking
and zero-filling happen on small data after a single aggregate of the ledger.

Every function takes ``keys``, the columns that identify one ledger (by
default ``household_id``); passing ``("household_id", "export_id")`` reports
each historical snapshot of a household separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashloom.functions.money import MONEY, money_sum
from cashloom.operators.classify import SPEND_FLOWS
from cashloom.operators.numbering import block_row_number

KEYS = ("household_id",)
TOP_CATEGORIES = 15


def flow_cube(ledger: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Rows, amount and spend per (keys, month, flow, category, income_source).

    Null category and null income source form their own groups.  ``amount`` is
    0.00 when all amounts of a group are null; ``spend`` is null for flows
    without spend.
    """
    return ledger.groupBy(*keys, "month", "flow", "category", "income_source").agg(
        F.count(F.lit(1)).alias("rows"),
        money_sum("amount").alias("amount"),
        F.sum("spend").cast(MONEY).alias("spend"),
    )


def merchant_cube(ledger: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Net spend per (keys, month, merchant) over expense and refund rows with a merchant."""
    return (
        ledger.where(F.col("flow").isin(*SPEND_FLOWS) & F.col("merchant").isNotNull())
        .groupBy(*keys, "month", "merchant")
        .agg(F.sum("spend").cast(MONEY).alias("total"))
    )


def spend_cube(cube: DataFrame) -> DataFrame:
    return cube.where(F.col("flow").isin(*SPEND_FLOWS))


def rank_window(keys: Sequence[str], value: str, name: str) -> Window:
    return Window.partitionBy(*keys).orderBy(F.desc(value), F.asc(name))


def monthly_summary(cube: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per month with expense, refund, income or incoming-transfer rows: expenses net of refunds, income, transfers."""
    active = cube.where(F.col("flow").isin("expense", "refund", "income", "transfer_in"))
    return active.groupBy(*keys, "month").agg(
        money_sum(F.when(F.col("flow").isin(*SPEND_FLOWS), F.col("spend"))).alias("expenses"),
        money_sum(F.when(F.col("flow") == "income", F.col("amount"))).alias("income"),
        money_sum(F.when(F.col("flow") == "transfer_in", F.col("amount"))).alias("transfers"),
    )


def category_spend(cube: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """All-time net spend and row count per non-null category."""
    return (
        spend_cube(cube)
        .where(F.col("category").isNotNull())
        .groupBy(*keys, "category")
        .agg(money_sum("spend").alias("total"), F.sum("rows").cast("bigint").alias("count"))
    )


def category_totals(cube: DataFrame, keys: Sequence[str] = KEYS, limit: int = TOP_CATEGORIES) -> DataFrame:
    """Top categories by net spend (descending, then name in binary order); ranks 1..limit."""
    ranked = category_spend(cube, keys).withColumn("rank", F.row_number().over(rank_window(keys, "total", "category")))
    return ranked.where(F.col("rank") <= limit).select(
        *keys, F.col("rank").cast("int"), "category", "total", "count"
    )


def category_months(cube: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Months with at least one expense or refund row of a non-null category."""
    return spend_cube(cube).where(F.col("category").isNotNull()).select(*keys, "month").distinct()


def category_month_spend(cube: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        spend_cube(cube)
        .where(F.col("category").isNotNull())
        .groupBy(*keys, "category", "month")
        .agg(F.sum("spend").alias("_v"))
    )


def zero_filled(grid: DataFrame, values: DataFrame, on: Sequence[str], value: str = "_v") -> DataFrame:
    """Left join of a key grid to values, 0.00 where a cell has none."""
    return grid.join(values, list(on), "left").withColumn(
        "total", F.coalesce(F.col(value), F.lit(0)).cast(MONEY)
    ).drop(value)


def category_by_month(cube: DataFrame, keys: Sequence[str] = KEYS, limit: int = TOP_CATEGORIES) -> DataFrame:
    """Spend of each top category in every category month, zero-filled."""
    top = category_totals(cube, keys, limit).select(*keys, "category")
    grid = top.join(category_months(cube, keys), list(keys))
    out = zero_filled(grid, category_month_spend(cube, keys), [*keys, "category", "month"])
    return out.select(*keys, "category", "month", "total")


def category_matrix_wide(cube: DataFrame, keys: Sequence[str] = KEYS, limit: int = TOP_CATEGORIES) -> DataFrame:
    """``category_by_month`` with one row per category: its months in order and the total of each."""
    cells = F.array_sort(F.collect_list(F.struct("month", "total")))
    wide = category_by_month(cube, keys, limit).groupBy(*keys, "category").agg(cells.alias("cells"))
    ranks = category_totals(cube, keys, limit).select(*keys, "category", "rank")
    return wide.join(ranks, [*keys, "category"]).select(
        *keys, "rank", "category", F.col("cells.month").alias("months"), F.col("cells.total").alias("totals")
    )


def category_sheets(matrix: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """(keys, sheet): each ledger's category matrix as CSV text, a line per category and a column per month."""
    quoted = F.concat(F.lit('"'), F.replace("category", F.lit('"'), F.lit('""')), F.lit('"'))
    line = F.concat_ws(",", quoted, F.col("totals").cast("array<string>"))
    lines = F.array_sort(F.collect_list(F.struct("rank", line.alias("line"))))["line"]
    header = F.concat_ws(",", F.lit("Category"), F.first("months"))
    return matrix.groupBy(*keys).agg(F.concat_ws("\n", header, lines).alias("sheet"))


def income_by_source(cube: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Total and row count of true income per source, all sources ranked."""
    agg = (
        cube.where(F.col("flow") == "income")
        .groupBy(*keys, "income_source")
        .agg(money_sum("amount").alias("total"), F.sum("rows").cast("bigint").alias("count"))
    )
    ranked = agg.withColumn("rank", F.row_number().over(rank_window(keys, "total", "income_source")).cast("int"))
    return ranked.select(*keys, "rank", "income_source", "total", "count")


def income_months(cube: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    return cube.where(F.col("flow") == "income").select(*keys, "month").distinct()


def income_month_values(cube: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    return (
        cube.where(F.col("flow") == "income")
        .groupBy(*keys, "income_source", "month")
        .agg(F.sum("amount").alias("_v"))
    )


def income_by_month(cube: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Every income source crossed with every month having income, zero-filled."""
    sources = income_by_source(cube, keys).select(*keys, "income_source")
    grid = sources.join(income_months(cube, keys), list(keys))
    out = zero_filled(grid, income_month_values(cube, keys), [*keys, "income_source", "month"])
    return out.select(*keys, "income_source", "month", "total")


def txn_date(col: str = "txn_ts"):
    return F.date_format(F.col(col), "yyyy-MM-dd")


def expense_list(ledger: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Spending rows: expenses in file order, then refunds (negative spend) in file order."""
    rows = ledger.where(F.col("flow").isin(*SPEND_FLOWS)).withColumn(
        "_refund", (F.col("flow") == "refund").cast("int")
    )
    numbered = block_row_number(rows, keys, [("_refund", True)], line="line_no", name="position")
    return numbered.select(
        *dict.fromkeys([*keys, "position", "export_id", "line_no"]),
        txn_date().alias("txn_date"),
        "merchant",
        "category",
        "account",
        "spend",
        "month",
    )


def income_list(ledger: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """True income rows with their source labels, in file order."""
    rows = ledger.where(F.col("flow") == "income")
    numbered = block_row_number(rows, keys, [], line="line_no", name="position")
    return numbered.select(
        *dict.fromkeys([*keys, "position", "export_id", "line_no"]),
        txn_date().alias("txn_date"),
        "income_source",
        "amount",
        "account",
        "month",
    )


def active_months(summary: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Months of the monthly summary numbered from 1 in ascending order; gaps stay gaps."""
    w = Window.partitionBy(*keys).orderBy("month")
    return summary.select(*keys, F.row_number().over(w).cast("int").alias("month_index"), "month")
