"""Renamed accounts, suggested overrides and matched transfers against plain versions; all rows are invented."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

from cashloom.operators.account_renames import account_renames
from cashloom.operators.quality import missing_accounts
from cashloom.operators.suggestions import override_suggestions
from cashloom.operators.transfer_matches import transfer_matches
from cashloom.plans.ledger import LedgerPlan
from tests.builders import export_file, household, inputs, line, transfer_rules

SEEN = ["Card (...11)", "Card (...12)", "Joint (...3)", "Cash", "cash "]
# Missing name, and the only untracked account of that name.
RENAMES = {"Joint (...9) ": "Joint (...3)", "Joint": "Joint (...3)", "Card": None, "Cash (old)": None, "CASH": None, "Gone": None}


def test_account_renames_equal_a_rebuild_with_the_new_name(spark):
    rng = random.Random(5)
    tables, trials = defaultdict(list), {}
    for base in (100, 200, 300):
        lines = [
            (no, f"202{rng.choice([5, 6, 6, 6])}-02-0{rng.randrange(1, 9)}", rng.choice(["Shop", "Payroll", None]), rng.choice(["Food", "Gifts", "Books", "Move", None]),
             SEEN[no % len(SEEN)], rng.choice(["PAY", "x", None]), f"{rng.choice(['-', '', ''])}{rng.randrange(0, 50)}.{no:02d}")
            for no in range(1, 40)
        ]
        for n, name in enumerate([None, *RENAMES]):
            hid = base + n
            trials[hid] = base, name
            tracked = ["Cash", "cash "] + [RENAMES[m] or m if m == name else m for m in RENAMES]
            tables["households"].append(household(hid, tracked, [2026]))
            tables["files"].append(export_file(hid, hid, "transactions.csv", "2026-03-01 08:00:00"))
            tables["lines"] += [line(hid, *r) for r in lines]
            tables["incomes"].append((hid, hid, 1, ["PAY"], None, None, "Salary"))
            tables["transfers"] += transfer_rules(hid, 10 * hid, inflow_transfer_category=["Move"])
    plan = LedgerPlan(spark, inputs(spark, **tables))
    ledger = plan.ledger.persist()
    size, sums = Counter(), defaultdict(Decimal)
    kinds = {"expense": 0, "refund": 0, "income": 1, "transfer_in": 2}
    for r in ledger.collect():
        size[r.household_id] += 1
        if r.flow in kinds:
            sums[r.household_id, kinds[r.flow]] += r.amount if kinds[r.flow] else r.spend
    missing = missing_accounts(plan.deduped, plan.snapshots, plan.profiles)
    got = {(r.household_id, r.account): tuple(r)[2:] for r in account_renames(missing, plan.deduped, plan.corrected, ledger, plan.profiles).collect()}
    for hid, (base, name) in trials.items():
        if name:
            change = [sums[hid, k] - sums[base, k] for k in range(3)]
            assert got[base, name] == (RENAMES[name], size[hid] - size[base], *change), (base, name)
    assert any(v[1] for v in got.values()) and len([k for k in got if k[0] == 100]) == len(RENAMES)
    ledger.unpersist()


def test_override_suggestions_follow_the_votes(spark):
    rng = random.Random(8)
    rows = [
        (rng.randrange(6), rng.choice(["Shop", "shop", "Cafe", None]), rng.choice(["Food", "food", "Gifts", None]), rng.choice(["expense", "refund", "income"]), Decimal(rng.randrange(-9, 99)))
        for _ in range(150)
    ]
    ledger = spark.createDataFrame(rows, "household_id long, merchant string, category string, flow string, spend decimal(18,2)")
    filed = defaultdict(list)
    for hid, merchant, category, flow, spend in rows:
        if merchant and category and flow != "income":
            filed[hid, merchant, category].append(spend)
    want = set()
    for merchant in ("Shop", "shop", "Cafe"):
        own = defaultdict(list)
        for (hid, m, category), spends in filed.items():
            if m == merchant:
                own[hid].append((-len(spends), category))
        votes = Counter(min(v)[1] for v in own.values())
        count, usual = min((-n, c) for c, n in votes.items())
        want |= {
            (hid, m, c, usual, len(s), sum(s), -count, len(own)) for (hid, m, c), s in filed.items() if m == merchant and c != usual
        }
    assert {tuple(r) for r in override_suggestions(ledger).collect()} == want and len(want) > 10
    assert override_suggestions(ledger.where("false")).count() == 0


def test_transfers_take_the_earliest_free_arrival(spark):
    rng = random.Random(3)
    lines = [
        (rng.choice([1, 1, 1, 2]), no, dt.datetime(2026, 1, 1 + rng.randrange(28), rng.randrange(24)), rng.choice(["A", "B", "B ", None]),
         Decimal(rng.choice([-20, -20, 20, 20, -9, 9, 7, -1000, 0])))
        for no in range(1, 500)
    ]
    schema = "household_id long, line_no long, txn_ts timestamp_ntz, account string, amount decimal(18,2), export_id long, month string"
    deduped = spark.createDataFrame([(*r, r[0], "2026-01") for r in lines], schema)
    ledger = deduped.where("account is not null").selectExpr("*", "case when line_no % 3 = 0 then 'transfer_out' else 'expense' end as flow")
    free = sorted((r[2].date(), r[1], r[3], r[0], r[4]) for r in lines if r[4] > 0 and r[3])
    want = {}
    for hid, no, ts, account, amount in sorted(lines, key=lambda r: (r[2].date(), r[1])):
        if amount < 0 and account:
            fits = [a for a in free if a[3:] == (hid, -amount) and a[2] != account and 0 <= (a[0] - ts.date()).days <= 5]
            if fits:
                free.remove(fits[0])
                want[no] = fits[0][1], fits[0][2], (fits[0][0] - ts.date()).days
            elif no % 3 == 0:
                want[no] = None, None, None
    got = {r.line_no: tuple(r)[6:] for r in transfer_matches(ledger.where("amount < 0"), deduped).collect()}
    assert got == want and None in {v[0] for v in want.values()}
