"""Snapshot comparisons on a hand-built pair of exports."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import functions as F
from cashloom.operators.dedup import dedup_first, dedup_losses, merge_exports
from cashloom.operators.ingest import ingest_exports
from cashloom.operators.reports import monthly_summary
from cashloom.operators.snapshots import latest_snapshot, ordered_files
from cashloom.plans.ledger import LedgerPlan
from tests.builders import NO_STATEMENT_HEADER, export_file, household, inputs, line
from tests.golden import golden_inputs

# Invented exports: household 1 has an old and a new file, household 2 one file.
FILES = [
    export_file(11, 1, "transactions-jan.csv", "2026-01-10 08:00:00"),
    export_file(12, 1, "transactions-feb.csv", "2026-02-10 08:00:00"),
    export_file(13, 1, "transactions-copy.CSV", "2026-03-01 08:00:00"),
    export_file(14, 1, "transactions.csv", "2026-03-02 08:00:00", folder="archive"),
    export_file(21, 2, "Transactions.csv", "2026-02-01 08:00:00", header=NO_STATEMENT_HEADER),
]
LINES = [
    line(11, 1, "2026-01-02", "Shop", "Groceries", "Card", "S1", "-10.00"),
    line(11, 2, "2026-01-03", "Cafe", "Dining", "Card", "C1", "-5.00"),
    line(12, 1, "2026-01-02", "Shop", "Groceries", "Card", "S1", "-10.00"),
    line(12, 2, "2026-01-03", "Cafe", "Coffee", "Card", "C1", "-5.00"),
    line(12, 3, "2026-01-04", "Late", "Dining", "Card", "L1", "-2.00"),
    line(12, 4, "2026-02-01", "New", "Dining", "Card", "N1", "-1.00"),
    line(12, 5, "2026-01-02", "Shop", "Other", "Card", "S1", "-10.00"),
    line(21, 1, "1/2/2026", "Kiosk", "Dining", "Cash", "ignored text", "-3.00"),
    line(21, 2, "2026-01-02", "Kiosk", "Snacks", "Cash", None, "-3.00"),
]


def tables(spark):
    return inputs(
        spark,
        households=[household(1, ["Card"], [2026]), household(2, ["Cash"], [2026])],
        files=FILES,
        lines=LINES,
    )


def test_file_choice_ignores_copies_and_subfolders(spark):
    t = tables(spark)
    got = {r.household_id: r.export_id for r in latest_snapshot(t.export_files).collect()}
    assert got == {1: 12, 2: 21}
    seq = {r.export_id: r.file_seq for r in ordered_files(t.export_files).collect()}
    assert seq == {11: 1, 12: 2, 21: 1}


def test_dedup_drops_later_repeats_and_lists_them(spark):
    t = tables(spark)
    typed = ingest_exports(t.export_lines, t.export_files).where(F.col("export_id").isin(12, 21))
    kept = {(r.export_id, r.line_no) for r in dedup_first(typed).collect()}
    assert kept == {(12, 1), (12, 2), (12, 3), (12, 4), (21, 1)}
    again = {(r.export_id, r.line_no) for r in dedup_first(dedup_first(typed)).collect()}
    assert again == kept
    losses = [(r.export_id, r.line_no, r.kept_line_no, r.category, r.kept_category, r.same_category)
              for r in dedup_losses(typed).collect()]
    assert sorted(losses) == [(12, 5, 1, "Other", "Groceries", False), (21, 2, 1, "Snacks", "Dining", False)]


def test_merge_keeps_the_newest_files_line(spark):
    t = tables(spark)
    files = ordered_files(t.export_files)
    lines = t.export_lines.join(files.select("export_id"), "export_id", "left_semi")
    got = {(r.export_id, r.line_no, r.category) for r in merge_exports(ingest_exports(lines, t.export_files), files).collect()}
    assert got == {(12, 1, "Groceries"), (12, 2, "Coffee"), (12, 3, "Dining"), (12, 4, "Dining"), (21, 1, "Dining")}


def test_history_reports_keep_months_that_the_newest_export_dropped(spark):
    def months(history):
        return {r.month for r in monthly_summary(LedgerPlan(spark, t, history=history).cube).collect()}

    t = golden_inputs(spark)
    old = t.export_lines.where("txn_date like '2025%'").withColumn("export_id", F.col("export_id") + 1)
    older = t.export_files.withColumn("export_id", F.col("export_id") + 1).withColumn(
        "modified_ts", F.col("modified_ts") - F.expr("interval 90 days")
    )
    lines = t.export_lines.where("txn_date not like '2025%'").unionByName(old)
    t = replace(t, export_lines=lines, export_files=t.export_files.unionByName(older))
    merged = merge_exports(ingest_exports(t.export_lines, t.export_files), ordered_files(t.export_files))
    assert "2025-12" not in months(None)
    assert "2025-12" in months(merged)
