"""One job per query: ``job(spark, folder) -> DataFrame`` over the tables in ``folder``.

Jobs of one session share a stored ``LedgerPlan`` per folder, so the
classified ledger and its cubes are computed and written once.  Parameters
that the page sets interactively (period, search text, clicked slice) take the
values of the default view below and can be passed explicitly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashloom.functions.dates import parse_txn_date
from cashloom.functions.money import parse_amount
from cashloom.operators import classify as cls
from cashloom.operators import explore, history, insights, quality, reports
from cashloom.operators.account_renames import account_renames as _account_renames
from cashloom.operators.csv_ingest import csv_ingest as _csv_ingest, rejected_files
from cashloom.operators.dedup import dedup_losses as _dedup_losses
from cashloom.operators.dedup import merge_exports as _merge_exports
from cashloom.operators.ingest import export_validation as _export_validation
from cashloom.operators.ingest import TYPED_COLUMNS, ingest_exports as _ingest, type_lines, write_ingested
from cashloom.operators.rule_effects import lines_without_rule, rule_effects as _rule_effects
from cashloom.operators.snapshots import latest_and_previous, latest_snapshot as _latest, ordered_files
from cashloom.operators.suggestions import override_suggestions as _override_suggestions
from cashloom.operators.transfer_matches import transfer_matches as _transfer_matches
from cashloom.plans import build
from cashloom.plans.ledger import LedgerPlan, plan_for
from cashloom.session import new_work_dir, skew_safe
from cashloom.sources.report_store import (
    RESULTS,
    read_result,
    report_documents,
    stacked_results,
    write_documents,
    write_results,
)
from cashloom.sources.tables import LedgerInputs

# The default view: reporting date, search and drill-down selections.
AS_OF = "2026-12-15"
SEARCH_MONTH = "2026-06"
SEARCH_TERM = "BRAMble"
PAGE_TERM = "AR"
DRILL_CATEGORY = "Groceries"
DRILL_MERCHANT = "Bramblecart"
DRILL_INCOME_SOURCE = "Primary Salary"


def _plan(spark: SparkSession, folder: str) -> LedgerPlan:
    return plan_for(spark, folder)


def _inputs(spark: SparkSession, folder: str) -> LedgerInputs:
    return LedgerInputs.from_folder(skew_safe(spark), folder)


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return explore.spend_listing(_plan(spark, folder).ledger)


def _summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_summary(_plan(spark, folder).cube)


# Ingest and file choice


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return _latest(_inputs(spark, folder).export_files)


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    lines = _inputs(spark, folder).export_lines.select("export_id", "line_no", "txn_date").distinct()
    ts = parse_txn_date("txn_date")
    return lines.select("export_id", "line_no", ts.alias("txn_ts"), ts.isNotNull().alias("parsed"))


def coerce_amounts(spark: SparkSession, folder: str) -> DataFrame:
    lines = _inputs(spark, folder).export_lines.select("export_id", "line_no", "amount").distinct()
    return lines.select("export_id", "line_no", parse_amount("amount").alias("amount"))


def ingest_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Types every landed line, writes the typed table by month and the quarantine, returns the typed table."""
    i = _inputs(spark, folder)
    work = new_work_dir(spark, "ingest")
    typed_path, quarantine_path = os.path.join(work, "typed"), os.path.join(work, "quarantine")
    typed = type_lines(i.export_lines, i.export_files, keep_raw=True)
    write_ingested(typed, typed_path, quarantine_path, drop_copies=True)
    typed = typed.select(*TYPED_COLUMNS)
    return spark.read.schema(typed.schema).parquet(typed_path).select(*TYPED_COLUMNS)


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Types every record of the landed CSV files; returns the typed table.

    Beside it, records that cannot be typed are written with their raw text, and files that hold no
    export are listed with the columns they lack.
    """
    files, work = skew_safe(spark).read.parquet(f"{folder}/csv_files.parquet"), new_work_dir(spark, "csv-ingest")
    typed = _csv_ingest(files, keep_raw=True)
    write_ingested(typed, os.path.join(work, "typed"), os.path.join(work, "quarantine"))
    rejected_files(files).write.parquet(os.path.join(work, "rejected"))
    columns = [c for c in typed.columns if not c.startswith("raw_")]
    return spark.read.schema(typed.select(columns).schema).parquet(os.path.join(work, "typed")).select(columns)


def export_validation(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return _export_validation(i.export_lines, i.export_files)


def dedup_first(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).deduped.select("household_id", "export_id", "line_no")


def dedup_losses(spark: SparkSession, folder: str) -> DataFrame:
    return _dedup_losses(_plan(spark, folder).snapshot_lines.distinct())


def merged_history(inputs: LedgerInputs) -> DataFrame:
    """One history per household from all its qualifying files."""
    files = ordered_files(inputs.export_files)
    # Repeats of a line are equal rows, of which the merge keeps one.
    return _merge_exports(type_lines(inputs.export_lines, files), files)


def merge_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Merged history of all qualifying files per household, written as a table and read back."""
    merged = merged_history(_inputs(spark, folder))
    path = os.path.join(new_work_dir(spark, "merged"), "history")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.schema(merged.schema).parquet(path)


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    pairs = latest_and_previous(i.export_files)
    ids = pairs.select(F.explode(F.array("new_export_id", "prev_export_id")).alias("export_id")).where(
        F.col("export_id").isNotNull()
    )
    lines = i.export_lines.join(ids, "export_id", "left_semi")
    return history.snapshot_diff(_ingest(lines, i.export_files), pairs)


# Classification


def scope_filter(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).ledger.select("household_id", "export_id", "line_no")


def missing_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return build.missing_accounts(_plan(spark, folder))


def category_overrides(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).ledger.select("household_id", "export_id", "line_no", "original_category", "category")


def override_counts(spark: SparkSession, folder: str) -> DataFrame:
    return build.override_counts(_plan(spark, folder))


def override_chain_table(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (merchant, original category) pairs whose final category differs, per household."""
    led = _plan(spark, folder).ledger
    changed = led.where(
        F.col("merchant").isNotNull()
        & F.col("original_category").isNotNull()
        & ~F.col("category").eqNullSafe(F.col("original_category"))
    )
    return changed.select(
        "household_id", "merchant", F.col("original_category").alias("category"), F.col("category").alias("final_category")
    ).distinct()


def expense_categories(spark: SparkSession, folder: str) -> DataFrame:
    led = _plan(spark, folder).ledger
    return cls.expense_categories(led).select("household_id", "category").distinct()


def internal_transfers(spark: SparkSession, folder: str) -> DataFrame:
    led = _plan(spark, folder).ledger
    return led.where(F.col("amount") < 0).select("household_id", "export_id", "line_no", "is_transfer")


def label_inflows(spark: SparkSession, folder: str) -> DataFrame:
    led = _plan(spark, folder).ledger
    return led.where(F.col("amount") > 0).select(
        "household_id", "export_id", "line_no", "flow", "income_source", "rule_id"
    )


def classified_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).ledger.select(*cls.LEDGER_COLUMNS)


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    return build.stage_counts(_plan(spark, folder))


# The seven report result sets


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _summary(spark, folder)


def category_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_totals(_plan(spark, folder).cube)


def category_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_by_month(_plan(spark, folder).cube)


def income_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return reports.income_by_source(_plan(spark, folder).cube)


def income_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.income_by_month(_plan(spark, folder).cube)


def expense_list(spark: SparkSession, folder: str) -> DataFrame:
    return reports.expense_list(_plan(spark, folder).ledger)


def income_list(spark: SparkSession, folder: str) -> DataFrame:
    return reports.income_list(_plan(spark, folder).ledger)


def active_months(spark: SparkSession, folder: str) -> DataFrame:
    return reports.active_months(_summary(spark, folder))


def flow_cube(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).cube


def merchant_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Net spend per household, month and merchant (exact merchant text)."""
    return _plan(spark, folder).merchants


def ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ledger_reconciliation(_plan(spark, folder).ledger)


def rule_effects(spark: SparkSession, folder: str) -> DataFrame:
    """What each override, income and transfer rule changes in its household's ledger."""
    plan = _plan(spark, folder)
    without_rule = lines_without_rule(plan.ledger, plan.profiles, plan.inputs.transfer_rules)
    path = new_work_dir(spark, "lines-without-rule")
    without_rule.write.parquet(path)
    without_rule = spark.read.schema(without_rule.schema).parquet(path)
    rules = {name: getattr(plan.inputs, name) for name in ("override_rules", "income_rules", "transfer_rules")}
    return _rule_effects(without_rule, plan.ledger, rules)


def account_renames(spark: SparkSession, folder: str) -> DataFrame:
    """What each missing tracked account was renamed to, and what the reports lack without it."""
    plan = _plan(spark, folder)
    return _account_renames(build.missing_accounts(plan), plan.deduped, plan.corrected, plan.ledger, plan.profiles)


def override_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Override rules that would file a household's merchants as most households do."""
    return _override_suggestions(_plan(spark, folder).ledger)


def transfer_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Outgoing money with its arrival in another account; a matched expense is likely a transfer."""
    plan = _plan(spark, folder)
    return _transfer_matches(plan.ledger, plan.deduped)


# Build, dry run and stored reports


def build_reports(spark: SparkSession, folder: str) -> DataFrame:
    plan, out = _plan(spark, folder), new_work_dir(spark, "reports")
    sizes = build.build_reports(plan, out)
    plan.reports_dir = out
    return sizes


def check_run(spark: SparkSession, folder: str) -> DataFrame:
    return build.check_run(LedgerPlan.from_folder(spark, folder, materialize=False))


def _built(spark: SparkSession, folder: str) -> str:
    """Folder of the plan's stored reports, written on first use."""
    plan = _plan(spark, folder)
    if plan.reports_dir is None:
        out = new_work_dir(spark, "reports")
        build.build_reports(plan, out)
        plan.reports_dir = out
    return plan.reports_dir


def report_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The stored monthly result, read back with its fixed schema."""
    return read_result(spark, _built(spark, folder), "monthly")


def report_document(spark: SparkSession, folder: str) -> DataFrame:
    """Writes one JSON document per household from the stored results and returns the documents."""
    out = _built(spark, folder)
    docs = report_documents({name: read_result(spark, out, name) for name in RESULTS})
    # Households whose snapshot gives no rows have an empty document.
    docs = _plan(spark, folder).snapshots.select("household_id").join(docs, "household_id", "left")
    path = os.path.join(new_work_dir(spark, "documents"), "documents")
    write_documents(docs, path)
    return spark.read.schema(docs.schema).json(path)


def category_matrix_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Writes a CSV sheet per household, each in a folder named for it, and returns the matrix behind them."""
    matrix = reports.category_matrix_wide(_plan(spark, folder).cube)
    path = os.path.join(new_work_dir(spark, "sheets"), "category-by-month")
    reports.category_sheets(matrix).write.partitionBy("household_id").text(path)
    return matrix


# Page views


def completed_months(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return insights.completed_months(_summary(spark, folder), as_of)


def cashflow_kpis(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    plan = _plan(spark, folder)
    return insights.cashflow_kpis(_summary(spark, folder), plan.snapshots, as_of)


def monthly_net(spark: SparkSession, folder: str) -> DataFrame:
    return insights.monthly_net(_summary(spark, folder))


def monthly_vs_average(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return insights.monthly_vs_average(_summary(spark, folder), cashflow_kpis(spark, folder, as_of))


def period_categories(spark: SparkSession, folder: str) -> DataFrame:
    return insights.period_categories(_plan(spark, folder).cube)


def period_income(spark: SparkSession, folder: str) -> DataFrame:
    return insights.period_income(_plan(spark, folder).cube)


def top_merchants(spark: SparkSession, folder: str) -> DataFrame:
    return insights.top_merchants(_plan(spark, folder).merchants)


def percent_of_leader(spark: SparkSession, folder: str) -> DataFrame:
    return insights.percent_of_leader(top_merchants(spark, folder))


def active_month_average(spark: SparkSession, folder: str) -> DataFrame:
    return insights.active_month_average(_plan(spark, folder).cube)


def latest_month(spark: SparkSession, folder: str) -> DataFrame:
    return insights.latest_month(_summary(spark, folder))


def category_rank(spark: SparkSession, folder: str) -> DataFrame:
    return insights.category_rank(_plan(spark, folder).cube)


def breakdown_share(spark: SparkSession, folder: str) -> DataFrame:
    return insights.breakdown_share(period_categories(spark, folder), period_income(spark, folder))


def top_trend_categories(spark: SparkSession, folder: str) -> DataFrame:
    return insights.top_trend_categories(category_by_month(spark, folder))


def top_income_series(spark: SparkSession, folder: str) -> DataFrame:
    plan = _plan(spark, folder)
    return insights.top_income_series(reports.income_by_source(plan.cube), plan.household_settings)


def dense_series(spark: SparkSession, folder: str) -> DataFrame:
    return insights.dense_series(_plan(spark, folder).cube, _summary(spark, folder))


def category_trend_series(spark: SparkSession, folder: str) -> DataFrame:
    return insights.category_trend_series(
        _plan(spark, folder).cube, _summary(spark, folder), top_trend_categories(spark, folder)
    )


def income_trend_series(spark: SparkSession, folder: str) -> DataFrame:
    plan = _plan(spark, folder)
    return insights.income_trend_series(
        plan.cube, _summary(spark, folder), top_income_series(spark, folder), active_month_average(spark, folder)
    )


# Search and drill-down


def search_transactions(
    spark: SparkSession, folder: str, month: str | None = SEARCH_MONTH, category: str | None = None,
    term: str = SEARCH_TERM,
) -> DataFrame:
    rows = explore.search_transactions(_listing(spark, folder), month, category, term)
    return rows.select("household_id", *explore.LISTING_COLUMNS)


def selection_totals(
    spark: SparkSession, folder: str, month: str | None = SEARCH_MONTH, category: str | None = None,
    term: str = SEARCH_TERM,
) -> DataFrame:
    return explore.selection_totals(_listing(spark, folder), month, category, term)


def drill_down_category(spark: SparkSession, folder: str, category: str = DRILL_CATEGORY, term: str = "") -> DataFrame:
    rows = explore.drill_down_category(_listing(spark, folder), category, term)
    return rows.select("household_id", *explore.LISTING_COLUMNS)


def drill_down_merchant(
    spark: SparkSession, folder: str, merchant: str = DRILL_MERCHANT, month: str | None = SEARCH_MONTH
) -> DataFrame:
    rows = explore.drill_down_merchant(_listing(spark, folder), merchant, month)
    return rows.select("household_id", *explore.LISTING_COLUMNS)


def drill_down_month(spark: SparkSession, folder: str, month: str = SEARCH_MONTH) -> DataFrame:
    rows = explore.drill_down_month(_listing(spark, folder), month)
    return rows.select("household_id", *explore.LISTING_COLUMNS)


def transaction_page(spark: SparkSession, folder: str) -> DataFrame:
    return explore.transaction_page(_listing(spark, folder))


def transaction_page_sorted(
    spark: SparkSession, folder: str, column: str = "merchant", ascending: bool = True
) -> DataFrame:
    return explore.transaction_page_sorted(_listing(spark, folder), column, ascending)


def income_drill_down(
    spark: SparkSession, folder: str, income_source: str | None = DRILL_INCOME_SOURCE, month: str | None = None
) -> DataFrame:
    return explore.income_drill_down(explore.income_listing(_plan(spark, folder).ledger), income_source, month)


def income_drill_down_by_month(spark: SparkSession, folder: str, month: str = SEARCH_MONTH) -> DataFrame:
    return explore.income_month_drill_down(explore.income_listing(_plan(spark, folder).ledger), month)


def transaction_search_page(spark: SparkSession, folder: str, term: str = PAGE_TERM) -> DataFrame:
    return explore.transaction_search_page(_listing(spark, folder), term=term)


def category_domain(spark: SparkSession, folder: str) -> DataFrame:
    return explore.category_domain(_listing(spark, folder))


# History


def _history_plan(spark: SparkSession, folder: str) -> tuple[LedgerPlan, DataFrame]:
    """A plan classifying every qualifying file of a household as its own snapshot.

    Only the marked lines (read three times by the labelling pass) and the flow
    cube are stored; the other stages are read once.
    """
    i = _inputs(spark, folder)
    files = ordered_files(i.export_files)
    plan = LedgerPlan(
        spark,
        i,
        work_dir=new_work_dir(spark, "history"),
        snapshots=files.select("household_id", "export_id", "file_path", "modified_ts"),
        keys=("household_id", "export_id"),
        stored=("marked", "flow_cube"),
    )
    return plan, files


def restated_months(spark: SparkSession, folder: str) -> DataFrame:
    plan, files = _history_plan(spark, folder)
    summaries = reports.monthly_summary(plan.cube, plan.keys)
    return history.restated_months(summaries, files)


def late_postings(spark: SparkSession, folder: str) -> DataFrame:
    plan = _plan(spark, folder)
    pairs = latest_and_previous(plan.inputs.export_files)
    prev = plan.inputs.export_lines.join(
        pairs.select(F.col("prev_export_id").alias("export_id")).where(F.col("export_id").isNotNull()),
        "export_id",
        "left_semi",
    )
    return history.late_postings(plan.deduped, type_lines(prev, plan.inputs.export_files), pairs)


def refund_matches(spark: SparkSession, folder: str) -> DataFrame:
    return history.refund_matches(_plan(spark, folder).ledger)


def history_double_counts(spark: SparkSession, folder: str) -> DataFrame:
    return history.history_double_counts(merge_exports(spark, folder), _inputs(spark, folder).export_files)


def history_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Classifies the merged history, writes its seven result tables and returns them stacked.

    Years that the newest export no longer holds stay in these reports.
    """
    work = new_work_dir(spark, "history-reports")
    plan = LedgerPlan(spark, _inputs(spark, folder), work_dir=work, history=merge_exports(spark, folder))
    out = os.path.join(work, "reports")
    write_results(build.history_tables(plan), out)
    return stacked_results({name: read_result(spark, out, name) for name in RESULTS})
