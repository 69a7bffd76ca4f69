"""Laws that hold on any input: one flow per line, money adds up, partitioning does not matter."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cashloom.operators import quality, reports
from cashloom.operators.classify import FLOWS
from cashloom.operators.dedup import dedup_first
from cashloom.plans import build
from cashloom.plans.ledger import LedgerPlan
from tests.conftest import table_set
from tests.helpers import rows_of_spark


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def plan(request, spark):
    return LedgerPlan.from_folder(spark, table_set(request.param))


def test_every_line_has_exactly_one_flow(plan):
    bad = plan.ledger.where(~F.col("flow").isin(*FLOWS) | F.col("flow").isNull()).count()
    assert bad == 0
    keys = plan.ledger.groupBy("export_id", "line_no").count().where("count > 1").count()
    assert keys == 0


def test_money_adds_up(plan):
    assert quality.ledger_reconciliation(plan.ledger).where(~F.col("balanced")).count() == 0
    cube_rows = plan.cube.groupBy("household_id").agg(F.sum("rows").alias("n"))
    stages = build.stage_counts(plan).select("household_id", F.col("rows_in_scope").alias("n"))
    assert rows_of_spark(cube_rows) == rows_of_spark(stages.where("n > 0"))


def test_expense_list_sums_to_monthly_expenses(plan):
    listed = reports.expense_list(plan.ledger).groupBy("household_id", "month").agg(F.sum("spend").cast("decimal(18,2)").alias("e"))
    summary = reports.monthly_summary(plan.cube).where(
        F.col("month").isin([r.month for r in listed.select("month").distinct().collect()])
    )
    want = summary.join(listed.select("household_id", "month"), ["household_id", "month"]).select("household_id", "month", F.col("expenses").alias("e"))
    assert rows_of_spark(listed) == rows_of_spark(want)


def test_dedup_is_idempotent(plan):
    once = plan.deduped
    assert rows_of_spark(dedup_first(once)) == rows_of_spark(once)


def test_results_do_not_depend_on_partitioning(spark):
    folder = table_set("odd")
    results = []
    for n in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        lazy = LedgerPlan.from_folder(spark, folder, materialize=False)
        results.append(rows_of_spark(reports.expense_list(lazy.ledger)))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
