"""Headline figures, period breakdowns, rankings and trend series.

These are the page-level views over the report results.  All of them run on
aggregates (the monthly summary, the flow cube and the merchant cube), never
on transaction rows, so their windows and grids see a few rows per household.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashloom.functions.money import MONEY, half_up_units, money_sum, whole_percent
from cashloom.operators.reports import (
    KEYS,
    TOP_CATEGORIES,
    category_month_spend,
    rank_window,
    spend_cube,
    category_spend,
    category_totals,
    income_by_source,
    income_month_values,
    zero_filled,
)

TOP_MERCHANTS = 12
TOP_TREND_CATEGORIES = 5
TOP_INCOME_SERIES = 3
ALL_PERIOD = "all"


def current_month(as_of: dt.date | str) -> Column:
    return F.date_format(F.lit(str(as_of)).cast("date"), "yyyy-MM")


def completed_months(summary: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Monthly summary without the month of ``as_of``; later and earlier months stay."""
    return summary.where(F.col("month") != current_month(as_of))


def cashflow_kpis(
    summary: DataFrame, ledgers: DataFrame, as_of: dt.date | str, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Totals, monthly averages and savings rate over completed months.

    ``ledgers`` lists the key of every ledger to report (households with a
    snapshot), so a ledger without completed months still gets a row of zeros.
    Averages divide by the number of months, or by 1 when there are none.
    """
    done = completed_months(summary, as_of).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("months"),
        money_sum("income").alias("total_income"),
        money_sum("expenses").alias("total_spend"),
    )
    k = ledgers.select(*keys).distinct().join(done, list(keys), "left")
    months = F.coalesce(F.col("months"), F.lit(0)).cast("bigint")
    income = F.coalesce(F.col("total_income"), F.lit(0)).cast(MONEY)
    spend = F.coalesce(F.col("total_spend"), F.lit(0)).cast(MONEY)
    divisor = F.greatest(months, F.lit(1)).cast("double")
    out = k.select(
        *keys,
        months.alias("months"),
        income.alias("total_income"),
        spend.alias("total_spend"),
        (income - spend).cast(MONEY).alias("net"),
        (income.cast("double") / divisor).alias("avg_income"),
        (spend.cast("double") / divisor).alias("avg_spend"),
    )
    return out.withColumn("avg_net", F.col("avg_income") - F.col("avg_spend")).withColumn(
        "savings_rate",
        F.when(
            F.col("total_income") > 0, F.col("net").cast("double") / F.col("total_income").cast("double") * 100.0
        ).otherwise(F.lit(0.0)),
    )


def monthly_net(summary: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Income minus expenses per month (transfers left out); zero counts as surplus."""
    net = (F.col("income") - F.col("expenses")).cast(MONEY)
    return summary.select(*keys, "month", net.alias("net"), (net >= 0).alias("surplus"))


def monthly_vs_average(summary: DataFrame, kpis: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Each month, the current one included, beside the completed-month averages."""
    return summary.join(kpis.select(*keys, "avg_spend", "avg_income"), list(keys), "left").select(
        *keys, "month", "expenses", "income", "avg_spend", "avg_income"
    )


def _period_rank(keys: Sequence[str], value: str, name: str) -> Window:
    return Window.partitionBy(*keys, "period").orderBy(F.desc(value), F.asc(name))


def period_categories(cube: DataFrame, keys: Sequence[str] = KEYS, limit: int = TOP_CATEGORIES) -> DataFrame:
    """Top categories per month (ranked on exact sums, shown in whole units) and for 'all' (cents)."""
    whole = category_totals(cube, keys, limit).select(
        *keys, F.lit(ALL_PERIOD).alias("period"), "rank", "category", "total"
    )
    monthly = (
        spend_cube(cube)
        .where(F.col("category").isNotNull())
        .groupBy(*keys, F.col("month").alias("period"), "category")
        .agg(F.sum("spend").alias("exact"))
        .withColumn("rank", F.row_number().over(_period_rank(keys, "exact", "category")).cast("int"))
        .where(F.col("rank") <= limit)
        .select(*keys, "period", "rank", "category", half_up_units("exact").alias("total"))
    )
    return whole.unionByName(monthly)


def period_income(cube: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """All income sources per month (whole units) and for 'all' (cents), ranked."""
    whole = income_by_source(cube, keys).select(
        *keys, F.lit(ALL_PERIOD).alias("period"), "rank", "income_source", "total"
    )
    monthly = (
        cube.where(F.col("flow") == "income")
        .groupBy(*keys, F.col("month").alias("period"), "income_source")
        .agg(F.sum("amount").alias("exact"))
        .withColumn("rank", F.row_number().over(_period_rank(keys, "exact", "income_source")).cast("int"))
        .select(*keys, "period", "rank", "income_source", half_up_units("exact").alias("total"))
    )
    return whole.unionByName(monthly)


def top_merchants(merchants: DataFrame, keys: Sequence[str] = KEYS, limit: int = TOP_MERCHANTS) -> DataFrame:
    """Top merchants by net spend for every month and for 'all'; merchant text taken exactly.

    ``merchants`` is the (keys, month, merchant) pre-aggregate; the 'all'
    period re-aggregates it rather than the ledger.
    """
    monthly = merchants.select(*keys, F.col("month").alias("period"), "merchant", "total")
    whole = merchants.groupBy(*keys, "merchant").agg(F.sum("total").alias("total")).select(
        *keys, F.lit(ALL_PERIOD).alias("period"), "merchant", "total"
    )
    both = monthly.unionByName(whole)
    ranked = both.withColumn("rank", F.row_number().over(_period_rank(keys, "total", "merchant")).cast("int"))
    return ranked.where(F.col("rank") <= limit).select(
        *keys, "period", "rank", "merchant", F.col("total").cast(MONEY).alias("total")
    )


def percent_of_leader(top: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Each ranked merchant as a whole percentage of the period's leader (leader 0 counts as 1)."""
    w = Window.partitionBy(*keys, "period")
    leader = F.max(F.when(F.col("rank") == 1, F.col("total"))).over(w)
    leader = F.when(leader == 0, F.lit(1).cast(MONEY)).otherwise(leader)
    return top.withColumn("pct", whole_percent(F.col("total"), leader)).select(
        *keys, "period", "rank", "merchant", "total", "pct"
    )


def active_month_average(cube: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per income source, the mean monthly total over months where it is above zero (null if none)."""
    avg = (
        income_month_values(cube, keys)
        .where(F.col("_v") > 0)
        .groupBy(*keys, "income_source")
        .agg(F.avg(F.col("_v").cast("double")).alias("avg_active"))
    )
    sources = income_by_source(cube, keys).select(*keys, "income_source")
    return sources.join(avg, [*keys, "income_source"], "left")


def latest_month(summary: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    return summary.groupBy(*keys).agg(F.max("month").alias("month"))


def category_rank(cube: DataFrame, keys: Sequence[str] = KEYS, slots: int = TOP_CATEGORIES) -> DataFrame:
    """All categories ranked by all-time net spend, with display slot (rank - 1) mod slots."""
    ranked = category_spend(cube, keys).withColumn(
        "rank", F.row_number().over(rank_window(keys, "total", "category")).cast("int")
    )
    return ranked.select(
        *keys, "category", "rank", F.pmod(F.col("rank") - 1, F.lit(slots)).cast("int").alias("slot"), "total"
    )


def breakdown_share(periods_cat: DataFrame, periods_inc: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Each slice's share of its breakdown (household, breakdown, period); null when the slices sum to 0."""
    slices = periods_cat.select(
        *keys, F.lit("category").alias("breakdown"), "period", F.col("category").alias("name"), "total"
    ).unionByName(
        periods_inc.select(
            *keys, F.lit("income").alias("breakdown"), "period", F.col("income_source").alias("name"), "total"
        )
    )
    whole = F.sum("total").over(Window.partitionBy(*keys, "breakdown", "period"))
    share = F.when(whole != 0, F.col("total").cast("double") / whole.cast("double"))
    return slices.withColumn("share", share)


def top_trend_categories(cat_by_month: DataFrame, keys: Sequence[str] = KEYS, limit: int = TOP_TREND_CATEGORIES):
    """The categories with the largest sums over their monthly totals; the first ``limit``."""
    sums = cat_by_month.groupBy(*keys, "category").agg(F.sum("total").cast(MONEY).alias("total"))
    ranked = sums.withColumn("rank", F.row_number().over(rank_window(keys, "total", "category")).cast("int"))
    return ranked.where(F.col("rank") <= limit).select(*keys, "rank", "category", "total")


def top_income_series(
    by_source: DataFrame, settings: DataFrame, keys: Sequence[str] = KEYS, limit: int = TOP_INCOME_SERIES
) -> DataFrame:
    """Top sources apart from the hidden label, plus the pinned label when it has income.

    ``settings`` carries ``hidden_income_label`` and ``pinned_income_label`` per
    household.
    """
    s = by_source.join(settings.select(*keys, "hidden_income_label", "pinned_income_label"), list(keys), "left")
    shown = s.where(~F.coalesce(F.col("income_source") == F.col("hidden_income_label"), F.lit(False)))
    w = Window.partitionBy(*keys).orderBy("rank")
    taken = shown.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= limit)
    taken = taken.select(*keys, "income_source", "rank", F.lit(False).alias("pinned"))
    pinned = s.where(F.col("income_source") == F.col("pinned_income_label")).select(
        *keys, "income_source", "rank", F.lit(True).alias("pinned")
    )
    pinned = pinned.join(taken.select(*keys, "income_source"), [*keys, "income_source"], "left_anti")
    return taken.unionByName(pinned)


def dense_series(cube: DataFrame, summary: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Spend of every top category for every active month, zero-filled."""
    cats = category_totals(cube, keys).select(*keys, "category")
    grid = cats.join(summary.select(*keys, "month"), list(keys))
    out = zero_filled(grid, category_month_spend(cube, keys), [*keys, "category", "month"])
    return out.select(*keys, "category", "month", "total")


def category_trend_series(cube: DataFrame, summary: DataFrame, top_trend: DataFrame, keys: Sequence[str] = KEYS):
    """Top trend categories, each with a value for every active month."""
    grid = top_trend.select(*keys, "category", "rank").join(summary.select(*keys, "month"), list(keys))
    out = zero_filled(grid, category_month_spend(cube, keys), [*keys, "category", "month"])
    return out.select(*keys, "category", "month", "rank", "total")


def income_trend_series(
    cube: DataFrame, summary: DataFrame, series: DataFrame, averages: DataFrame, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Chosen income sources with a value for every active month and their active-month average."""
    grid = series.select(*keys, "income_source", "pinned").join(summary.select(*keys, "month"), list(keys))
    out = zero_filled(grid, income_month_values(cube, keys), [*keys, "income_source", "month"])
    out = out.join(averages, [*keys, "income_source"], "left")
    return out.select(*keys, "income_source", "month", "total", "avg_active", "pinned")
