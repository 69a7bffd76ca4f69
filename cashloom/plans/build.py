"""The batch build and its dry run.

``build_reports`` chooses each household's newest qualifying export, stores
the classified ledger, overwrites the seven result tables and stores the
data-quality findings beside them.  ``check_run`` evaluates exactly the same
results, writes nothing and returns the findings.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashloom.operators import classify as cls
from cashloom.operators import quality
from cashloom.operators.explore import income_listing, spend_listing
from cashloom.operators.reports import (
    category_by_month,
    category_totals,
    expense_list,
    income_by_month,
    income_by_source,
    income_list,
    monthly_summary,
)
from cashloom.plans.ledger import LedgerPlan
from cashloom.sources.report_store import RESULTS, read_result, write_results


def report_tables(plan: LedgerPlan) -> dict[str, DataFrame]:
    """The seven result sets of each of the plan's ledgers, keyed by their report names."""
    cube, ledger, keys = plan.cube, plan.ledger, plan.keys
    return {
        "monthly": monthly_summary(cube, keys),
        "categories": category_totals(cube, keys),
        "catByMonth": category_by_month(cube, keys),
        "incomeCategories": income_by_source(cube, keys),
        "incByMonth": income_by_month(cube, keys),
        "transactions": expense_list(ledger, keys),
        "incomeTransactions": income_list(ledger, keys),
    }


def history_tables(plan: LedgerPlan) -> dict[str, DataFrame]:
    """The seven result sets of a plan over merged exports.

    Lines of different files have no common order, so both transaction lists have null positions.
    """
    unplaced = F.lit(None).cast("bigint")
    listings = {
        "transactions": spend_listing(plan.ledger).withColumn("position", unplaced),
        "incomeTransactions": income_listing(plan.ledger).withColumn("position", unplaced),
    }
    return report_tables(plan) | listings


def override_counts(plan: LedgerPlan) -> DataFrame:
    return quality.override_counts(cls.override_hits(plan.marked.where("in_scope"), plan.profiles), plan.inputs.override_rules)


def stage_counts(plan: LedgerPlan) -> DataFrame:
    return quality.stage_counts(plan.snapshot_lines, plan.deduped, plan.ledger, plan.snapshots)


def missing_accounts(plan: LedgerPlan) -> DataFrame:
    return quality.missing_accounts(plan.deduped, plan.snapshots, plan.profiles)


def households_without_snapshot(plan: LedgerPlan) -> DataFrame:
    return plan.inputs.households.select("household_id").join(plan.snapshots, "household_id", "left_anti")


def result_sizes(plan: LedgerPlan, tables: dict[str, DataFrame]) -> DataFrame:
    """(household_id, result, rows) for every household with a snapshot and every result set."""
    sizes = None
    for name, df in tables.items():
        s = df.groupBy("household_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("result", F.lit(name))
        sizes = s if sizes is None else sizes.unionByName(s)
    grid = plan.snapshots.select("household_id", F.explode(F.array(*[F.lit(r) for r in RESULTS])).alias("result"))
    return grid.join(sizes, ["household_id", "result"], "left").select(
        "household_id", "result", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def build_reports(plan: LedgerPlan, out_dir: str) -> DataFrame:
    """Runs the batch build into ``out_dir`` and returns the size of every written result."""
    spark = plan.spark
    write_results(report_tables(plan), out_dir)
    findings = {
        "stage_counts": stage_counts(plan),
        "missing_accounts": missing_accounts(plan),
        "override_counts": override_counts(plan),
        "households_without_snapshot": households_without_snapshot(plan),
    }
    for name, df in findings.items():
        df.write.mode("overwrite").parquet(os.path.join(out_dir, "quality", name))
    stored = {name: read_result(spark, out_dir, name) for name in RESULTS}
    return result_sizes(plan, stored)


def check_run(plan: LedgerPlan) -> DataFrame:
    """Dry run: evaluates every result set (no-op sink) and returns the findings per household.

    ``plan`` should have no work folder so no table is stored; its stages are
    kept in the executors' cache instead, so the exports are read once for all
    results and findings.
    """
    with plan.kept_in_cache():
        for df in report_tables(plan).values():
            df.write.format("noop").mode("overwrite").save()
        stages = quality.stage_counts(None, plan.deduped, plan.ledger, plan.snapshots)
        findings = quality.check_findings(stages, missing_accounts(plan), override_counts(plan))
        findings = findings.persist(StorageLevel.MEMORY_AND_DISK)
        findings.count()
        return findings
