"""Real CSV exports in a landing folder read into the landed-table layout."""

from __future__ import annotations

import os

from cashloom.operators.snapshots import latest_snapshot
from cashloom.plans.ledger import LedgerPlan
from cashloom.sources.csv_landing import read_landing
from cashloom.sources.tables import LedgerInputs
from tests.builders import household, inputs

# Made-up exports: quoted commas, doubled quotes, a line break in a note, and an older
# file without the statement column whose columns come in another order.
NEW = (
    "Date,Merchant,Category,Account,Original Statement,Notes,Amount,Tags\n"
    '2026-01-03,"Cafe ""Uno"", Inc",Dining,Card,CAFE,"two\nlines",-12.75,\n'
    "2026-01-04,Shop,Groceries,Card,S1,,-10.00,food\n"
    "2026-01-05,Payroll,Paychecks,Card,PAY 1,,900.00,\n"
)
OLD = "Amount,Date,Merchant,Category,Account,Notes,Tags\n-5.00,2025-12-30,Shop,Groceries,Card,,\n"


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_landing_folder_reads_by_header_name(spark, tmp_path):
    root = str(tmp_path / "landing")
    write(os.path.join(root, "42", "Transactions - Jan 2026.csv"), OLD)
    write(os.path.join(root, "42", "transactions.csv"), NEW)
    os.utime(os.path.join(root, "42", "Transactions - Jan 2026.csv"), (1_700_000_000, 1_700_000_000))
    write(os.path.join(root, "42", "transactions.csv.part"), NEW[:60])
    write(os.path.join(root, "42", "copy+1 of transactions.CSV"), OLD)
    files, lines = read_landing(spark, root)

    got = {r.file_name: (r.household_id, r.file_path, len(r.header)) for r in files.collect()}
    assert got["transactions.csv"] == (42, "/landing/42/transactions.csv", 8)
    assert got["copy+1 of transactions.CSV"][2] == 7
    assert got["Transactions - Jan 2026.csv"] == (42, "/landing/42/Transactions - Jan 2026.csv", 7)
    assert latest_snapshot(files).collect()[0].file_path == "/landing/42/transactions.csv"

    snap = latest_snapshot(files).collect()[0].export_id
    rows = {r.line_no: r for r in lines.where(lines.export_id == snap).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1].merchant == 'Cafe "Uno", Inc' and rows[1].notes == "two\nlines" and rows[1].amount == "-12.75"
    jan = [r.export_id for r in files.collect() if r.file_name == "Transactions - Jan 2026.csv"][0]
    old = lines.where(lines.export_id == jan).collect()
    assert len(old) == 1 and old[0].original_statement is None and old[0].txn_date == "2025-12-30"

    t = inputs(spark, households=[household(42, ["Card"], [2026])])
    plan = LedgerPlan(spark, LedgerInputs(t.households, files, lines, t.override_rules, t.income_rules, t.transfer_rules))
    flows = sorted((r.line_no, r.flow) for r in plan.ledger.collect())
    assert flows == [(1, "expense"), (2, "expense"), (3, "income")]


def test_blank_header_cells_and_wide_files_keep_their_columns(spark, tmp_path):
    # Made-up exports: one with a blank header cell, one with 35 leading columns of no use here.
    root = str(tmp_path / "landing")
    write(os.path.join(root, "1", "transactions-blank.csv"), "Date,Merchant,,Category,Account,Amount\n2026-01-02,Shop,x,Groceries,Card,-5\n")
    extra = ",".join(f"Extra {i}" for i in range(35))
    write(os.path.join(root, "1", "transactions-wide.csv"), f"{extra},Date,Merchant,Category,Account,Amount\n{',' * 35}2026-01-02,Shop,Groceries,Card,-5\n")
    _, lines = read_landing(spark, root)
    got = [(r.txn_date, r.merchant, r.category, r.account, r.amount) for r in lines.collect()]
    assert got == [("2026-01-02", "Shop", "Groceries", "Card", "-5")] * 2
