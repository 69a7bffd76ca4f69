"""Small in-test table sets in the landed-table layout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from cashloom.sources.tables import SCHEMAS, LedgerInputs

FULL_HEADER = ["Date", "Merchant", "Category", "Account", "Original Statement", "Notes", "Amount", "Tags"]
NO_STATEMENT_HEADER = ["Date", "Merchant", "Category", "Account", "Notes", "Amount", "Tags"]


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def household(hid, accounts, years, hidden=None, pinned=None):
    return (hid, f"hh-{hid}", ts("2024-01-01 00:00:00"), accounts, years, hidden, pinned)


def export_file(eid, hid, name, modified, landed=None, header=None, folder=None, origin="manual"):
    path = f"/landing/{hid}/{name}" if folder is None else f"/landing/{hid}/{folder}/{name}"
    return (eid, hid, path, name, header or FULL_HEADER, ts(modified), ts(landed or modified), 1000, origin)


def line(eid, no, date, merchant, category, account, statement, amount, notes=None, tags=None):
    return (eid, no, date, merchant, category, account, statement, notes, amount, tags)


def inputs(
    spark: SparkSession,
    households=(),
    files=(),
    lines=(),
    overrides=(),
    incomes=(),
    transfers=(),
) -> LedgerInputs:
    data = {
        "households": households,
        "export_files": files,
        "export_lines": lines,
        "override_rules": overrides,
        "income_rules": incomes,
        "transfer_rules": transfers,
    }
    return LedgerInputs(**{k: spark.createDataFrame(list(v), SCHEMAS[k]) for k, v in data.items()})


def transfer_rules(hid, start_id, **kinds):
    rows, rid = [], start_id
    for kind, values in kinds.items():
        for v in values:
            rows.append((rid, hid, kind, v))
            rid += 1
    return rows
