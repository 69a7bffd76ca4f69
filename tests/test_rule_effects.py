"""Effects of single rules against a full rebuild without each rule; households and lines are invented."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

from cashloom.operators.rule_effects import lines_without_rule, rule_effects
from cashloom.plans.ledger import LedgerPlan
from tests.builders import export_file, household, inputs, line

OVERRIDES = [
    (["Shop", "Cafe"], "Dining", "Groceries"), (["Shop"], "Groceries", "Credit Card Payment"), (["Cafe"], "Dining", "Groceries"),
    (["Payroll"], "Gifts", "Travel"), (["Nobody"], "Dining", "Travel"), (["Kiosk"], "Travel", "Books"),
]
INCOMES = [(["PAY"], None, None, "Salary"), (None, "Pay", None, "Salary"), (None, None, "Cafe", "Tips"), (["pay"], None, None, "x")]
TRANSFERS = [
    ("always_transfer_category", "Savings"), ("card_keyword", "shop"), ("card_keyword", "sho"), ("transfer_merchant", "Bank"),
    ("transfer_merchant", "Bank"), ("statement_keyword", "MOVE"), ("inflow_transfer_category", "Savings"),
    ("inflow_transfer_category", "Groceries"),
]
CATEGORIES = ["Dining", "Groceries", "Gifts", "Travel", "Books", "Savings", "Transfer", "Credit Card Payment", None]


def household_tables(hid: int, lines: list[tuple], skipped: tuple | None) -> dict[str, list]:
    """One household's rows; variant households lack one rule."""
    overrides = [(100 * hid + k, hid, k, *r) for k, r in enumerate(OVERRIDES) if ("override_rules", k) != skipped]
    incomes = [(100 * hid + k, hid, k, *r) for k, r in enumerate(INCOMES) if ("income_rules", k) != skipped]
    transfers = [(100 * hid + k, hid, *r) for k, r in enumerate(TRANSFERS) if ("transfer_rules", k) != skipped]
    return {
        "households": [household(hid, ["Card"], [2026])],
        "files": [export_file(hid, hid, "transactions.csv", "2026-03-01 08:00:00")],
        "lines": [line(hid, *r) for r in lines],
        "overrides": overrides, "incomes": incomes, "transfers": transfers,
    }


def test_effects_equal_a_rebuild_without_each_rule(spark):
    rng = random.Random(12)
    rules = [(t, k) for t, rows in (("override_rules", OVERRIDES), ("income_rules", INCOMES), ("transfer_rules", TRANSFERS)) for k in range(len(rows))]
    tables, bases = defaultdict(list), {}
    for base in range(4):
        lines = []
        for no in range(1, 26):
            merchant = rng.choice(["Shop", "Cafe", "Payroll", "Kiosk", "Bank", None])
            amount = rng.choice(["-", "", ""]) + f"{rng.randrange(0, 90)}.{no:02d}" if rng.random() < 0.95 else "none"
            lines.append((no, f"2026-0{rng.randrange(1, 4)}-11", merchant, rng.choice(CATEGORIES), "Card", rng.choice(["PAY", "move", "x", None]), amount))
        for number, skipped in enumerate([None, *rules]):
            hid = 1 + base * 50 + number
            bases.setdefault(hid, (1 + base * 50, skipped))
            for name, rows in household_tables(hid, lines, skipped).items():
                tables[name] += rows
    plan = LedgerPlan(spark, inputs(spark, **tables))
    ledger = plan.ledger.persist()
    seen = defaultdict(dict)
    for r in ledger.collect():
        seen[r.household_id][r.line_no] = (r.category, r.flow, r.income_source, r.amount)

    def total(hid: int, *flows: str) -> Decimal:
        return sum((v[3] for v in seen[hid].values() if v[1] in flows), Decimal(0))

    want = {}
    for hid, (base, skipped) in bases.items():
        if skipped:
            changed = sum(seen[hid][no] != seen[base][no] for no in seen[base])
            change = [total(base, *f) - total(hid, *f) for f in (("expense", "refund"), ("income",), ("transfer_in",))]
            want[skipped[0], 100 * base + skipped[1]] = (changed, -change[0], change[1], change[2])
    i = plan.inputs
    tables = {"override_rules": i.override_rules, "income_rules": i.income_rules, "transfer_rules": i.transfer_rules}
    without_rule = lines_without_rule(ledger, plan.profiles, i.transfer_rules).persist()
    got = {(r.rule_table, r.rule_id): tuple(r)[3:] for r in rule_effects(without_rule, ledger, tables).collect()}
    assert {k: got[k] for k in want} == want
    # The invented data must reach every kind of rule, and hold rules without effect.
    assert {t for (t, _), v in want.items() if v[0]} == set(tables)
    assert any(v[0] == 0 for v in want.values())
    ledger.unpersist()
