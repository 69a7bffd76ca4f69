"""Hand-worked values of the breakdown shares and the nested report; the figures are invented."""

from __future__ import annotations

import json
from decimal import Decimal

from cashloom.operators.insights import breakdown_share

SLICE = "household_id bigint, period string, rank int, {} string, total decimal(18,2)"


def test_shares_are_of_the_slices_shown(spark):
    spent = [(7, "all", 1, "Dining", 30), (7, "all", 2, "Books", 10), (7, "2026-01", 1, "Dining", 5), (7, "2026-01", 2, "Gifts", -5)]
    earned = [(7, "all", 1, "Salary", 900), (8, "all", 1, "Tips", 2), (8, "all", 2, "Salary", 6)]

    def frame(rows, name):
        return spark.createDataFrame([(*r[:4], Decimal(r[4])) for r in rows], SLICE.format(name))

    got = breakdown_share(frame(spent, "category"), frame(earned, "income_source")).collect()
    shares = {(r.household_id, r.breakdown, r.period, r.name): r.share for r in got}
    assert shares == {
        (7, "category", "all", "Dining"): 0.75, (7, "category", "all", "Books"): 0.25,
        (7, "category", "2026-01", "Dining"): None, (7, "category", "2026-01", "Gifts"): None,
        (7, "income", "all", "Salary"): 1.0, (8, "income", "all", "Tips"): 0.25, (8, "income", "all", "Salary"): 0.75,
    }
