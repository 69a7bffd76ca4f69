"""The golden ledger through every stage, with expected values worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cashloom.operators import insights, reports
from cashloom.plans import build
from cashloom.plans.ledger import LedgerPlan
from tests.golden import AS_OF, FLOWS, NO_STATEMENT_HEADER, golden_inputs

D = Decimal


@pytest.fixture(scope="module")
def plan(spark, tmp_path_factory):
    return LedgerPlan(spark, golden_inputs(spark), work_dir=str(tmp_path_factory.mktemp("golden")))


def flows_of(plan):
    return {r.line_no: r.flow for r in plan.ledger.select("line_no", "flow").collect()}


def test_every_branch_lands_in_its_flow(plan):
    got = flows_of(plan)
    want = {n: flow for flow, rows in FLOWS.items() for n in rows}
    assert got == want


def test_stage_counts(plan):
    r = build.stage_counts(plan).collect()[0]
    assert (r.rows_read, r.rows_after_dedup, r.rows_in_scope, r.empty_scope) == (28, 27, 24, False)
    assert (r.spend_rows, r.income_rows, r.transfer_in_rows, r.transfer_out_rows, r.ignored_rows) == (10, 6, 2, 4, 2)


def test_monthly_summary_keeps_gaps_and_negative_months(plan):
    got = {r.month: (r.expenses, r.income, r.transfers) for r in reports.monthly_summary(plan.cube).collect()}
    assert got == {
        "2025-12": (D("40.00"), D("0.00"), D("0.00")),
        "2026-01": (D("1420.50"), D("2000.00"), D("500.00")),
        "2026-02": (D("-2.75"), D("2400.00"), D("50.00")),
        "2026-04": (D("0.00"), D("2203.10"), D("0.00")),
    }


def test_category_totals_and_matrix_leave_out_null_category(plan):
    totals = [(r["rank"], r.category, r.total, r["count"]) for r in reports.category_totals(plan.cube).orderBy("rank").collect()]
    assert totals == [
        (1, "Mortgage", D("1000.00"), 1),
        (2, "Loan Repayment", D("200.00"), 1),
        (3, "Groceries", D("140.00"), 4),
        (4, "Credit Card Payment", D("75.00"), 1),
        (5, "Transfer", D("25.00"), 1),
        (6, "Dining", D("12.75"), 1),
    ]
    matrix = {(r.category, r.month): r.total for r in reports.category_by_month(plan.cube).collect()}
    assert sorted({m for _, m in matrix}) == ["2025-12", "2026-01", "2026-02"]
    assert matrix[("Groceries", "2026-02")] == D("-20.50")
    assert matrix[("Mortgage", "2025-12")] == D("0.00")


def test_income_by_source_and_active_month_average(plan):
    got = [(r.income_source, r.total, r["count"]) for r in reports.income_by_source(plan.cube).orderBy("rank").collect()]
    assert got == [
        ("Salary A", D("4200.00"), 2),
        ("Salary B", D("1500.00"), 1),
        ("Rental Income", D("800.00"), 1),
        ("Salary Other", D("100.00"), 1),
        ("Interest", D("3.10"), 1),
    ]
    avg = {r.income_source: r.avg_active for r in insights.active_month_average(plan.cube).collect()}
    assert avg["Salary A"] == pytest.approx(2100.0)
    assert avg["Interest"] == pytest.approx(3.10)


def test_kpis_over_completed_months(plan):
    summary = reports.monthly_summary(plan.cube)
    k = insights.cashflow_kpis(summary, plan.snapshots, AS_OF).collect()[0]
    assert (k.months, k.total_income, k.total_spend, k.net) == (3, D("4400.00"), D("1457.75"), D("2942.25"))
    assert k.avg_income == pytest.approx(1466.6667, abs=1e-3)
    assert k.avg_spend == pytest.approx(485.9167, abs=1e-3)
    assert k.avg_net == pytest.approx(980.75, abs=1e-3)
    assert k.savings_rate == pytest.approx(66.87, abs=0.01)


def test_period_breakdown_rounds_halves_up(plan):
    rows = insights.period_categories(plan.cube).where(F.col("period") == "2026-02").orderBy("rank").collect()
    assert [(r.category, r.total) for r in rows] == [("Dining", D("13.00")), ("Groceries", D("-20.00"))]


def test_top_merchants_all_period(plan):
    rows = insights.top_merchants(plan.merchants).where(F.col("period") == "all").orderBy("rank").collect()
    assert [(r.merchant, r.total) for r in rows] == [
        ("Acme Home Loans", D("1000.00")),
        ("Auto Finance", D("200.00")),
        ("Green Grocer", D("140.00")),
        ("Other Card", D("75.00")),
        ("Peer Pay", D("25.00")),
        ('Cafe "Uno", Inc', D("12.75")),
        ("Kiosk", D("5.00")),
    ]


def test_top_income_series_with_hidden_and_pinned(plan):
    got = insights.top_income_series(reports.income_by_source(plan.cube), plan.household_settings).collect()
    assert sorted((r.income_source, r.pinned) for r in got) == [
        ("Rental Income", False),
        ("Salary A", False),
        ("Salary B", False),
    ]


def test_expense_list_appends_refunds_after_expenses(plan):
    rows = reports.expense_list(plan.ledger).orderBy("position").collect()
    assert [r.line_no for r in rows] == [1, 2, 4, 5, 6, 8, 11, 16, 17, 15]
    assert rows[-1].spend == D("-20.50")
    assert rows[0].txn_date == "2025-12-30"


def test_without_statement_column_keys_and_rules_change(spark):
    plan = LedgerPlan(spark, golden_inputs(spark, header=NO_STATEMENT_HEADER))
    led = {r.line_no: r for r in plan.ledger.collect()}
    assert 4 not in led
    assert led[10].flow == "expense"
    assert led[13].income_source == "Salary B"
    assert led[23].income_source == "Paychecks"


def test_one_outflow_turns_a_category_into_refunds(spark):
    extra = [("2026-03-01", "My Bank", "Interest", "Checking", "FEE INT", "-1.00")]
    plan = LedgerPlan(spark, golden_inputs(spark, extra_rows=extra))
    assert flows_of(plan)[22] == "refund"


def test_reconciliation_balances(plan):
    from cashloom.operators.quality import ledger_reconciliation

    assert all(r.balanced for r in ledger_reconciliation(plan.ledger).collect())


def test_wide_category_matrix_holds_the_cells_of_the_long_one(plan):
    wide = reports.category_matrix_wide(plan.cube)
    cells = {(r.category, m, t) for r in wide.collect() for m, t in zip(r.months, r.totals, strict=True)}
    assert cells == {(r.category, r.month, r.total) for r in reports.category_by_month(plan.cube).collect()}
    sheet = reports.category_sheets(wide).first().sheet.split("\n")
    assert sheet[:2] == ["Category,2025-12,2026-01,2026-02", '"Mortgage",0.00,1000.00,0.00']
    assert len(sheet) == 7
