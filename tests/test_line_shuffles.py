"""How often, and with which columns, jobs over all landed lines shuffle them."""

from __future__ import annotations

import re

from cashloom.operators.ingest import export_validation, laid_out, type_lines, write_ingested
from cashloom.plans.jobs import merged_history
from cashloom.plans.ledger import LedgerPlan
from tests.builders import NO_STATEMENT_HEADER, export_file, inputs, line

# Invented exports; one line is landed twice, and two cells cannot be typed.
FILES = [
    export_file(1, 1, "transactions-1.csv", "2026-01-10 08:00:00"),
    export_file(2, 1, "transactions-2.csv", "2026-02-10 08:00:00", header=NO_STATEMENT_HEADER[1:]),
    export_file(3, 2, "transactions-3.csv", "2026-02-10 08:00:00"),
]
LINES = [
    line(1, 1, "2026-01-02", "Shop", "Groceries", "Card", "S1", "-10.00", notes="n"),
    line(1, 1, "2026-01-02", "Shop", "Groceries", "Card", "S1", "-10.00", notes="n"),
    line(1, 2, "someday", None, "Dining", "Card", "C1", "much"),
    line(1, 3, None, "Cafe", "Dining", "None", "C1", ""),
    line(2, 1, "someday", "Shop", "Groceries", "Card", "S1", "-10.00"),
]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_groups_lines_without_their_text(spark):
    t = inputs(spark, files=FILES, lines=LINES)
    found = export_validation(t.export_lines, t.export_files)
    assert not re.search(r"keys=\[[^\]]*(notes|merchant)", physical(found))
    counts = {r.export_id: tuple(r)[2:9] + (r.repeated_lines, r.strict_ok) for r in found.collect()}
    # The second file's header has no date, so its dates are missing and not bad.
    assert counts == {
        1: (3, 1, 1, 1, 1, 1, 1, 1, False),
        2: (1, 0, 1, 0, 0, 0, 0, 0, True),
        3: (0, 0, 0, 0, 0, 0, 0, 0, True),
    }


def test_merging_shuffles_no_unused_columns(spark):
    t = inputs(spark, files=FILES, lines=LINES)
    merged = merged_history(t)
    assert not re.search(r"keys=\[[^\]]*notes", physical(merged))
    assert sorted((r.export_id, r.line_no) for r in merged.collect()) == [(1, 1), (1, 2), (1, 3), (2, 1)]


def test_ingest_shuffles_lines_once_and_writes_copies_once(spark, tmp_path):
    t = inputs(spark, files=FILES, lines=LINES)
    typed = type_lines(t.export_lines, t.export_files.hint("broadcast"), keep_raw=True)
    assert re.findall(r"Exchange (\w+)partitioning", physical(laid_out(typed, drop_copies=True))) == ["range"]
    write_ingested(typed, str(tmp_path / "typed"), str(tmp_path / "quarantine"), drop_copies=True)
    lines = spark.read.parquet(str(tmp_path / "typed")).select("export_id", "line_no").collect()
    assert sorted(map(tuple, lines)) == [(1, 1), (1, 2), (1, 3), (2, 1)]
    bad = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert {(r.export_id, r.line_no, r.raw_txn_date) for r in bad} == {(1, 2, "someday"), (1, 3, None), (2, 1, "someday")}


def test_snapshot_lines_are_shuffled_once_whatever_they_are_joined_with(spark):
    t = inputs(spark, files=FILES, lines=LINES)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        node, steps = LedgerPlan(spark, t).corrected._jdf.queryExecution().executedPlan().initialPlan(), []
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # The first child of a join is the side of the lines.
    while not node.children().isEmpty():
        steps.append(node.nodeName())
        node = node.children().head()
    assert steps.count("Exchange") == 1
