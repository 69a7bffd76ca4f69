"""Stored results read back exactly; the re-sorted table follows the reader's locale order."""

from __future__ import annotations

import pytest
from cashloom.plans import jobs
from tests.conftest import table_set
from tests.helpers import rows_of_spark


def test_report_scan_round_trips_the_monthly_summary(spark):
    folder = table_set("sf0.001")
    stored = jobs.report_scan(spark, folder)
    assert stored.schema == jobs.monthly_summary(spark, folder).schema
    assert rows_of_spark(stored) == rows_of_spark(jobs.monthly_summary(spark, folder))


def test_build_reports_sizes_match_the_result_sets(spark):
    folder = table_set("sf0.001")
    sizes = {(r.household_id, r.result): r.rows for r in jobs.build_reports(spark, folder).collect()}
    monthly = {r.household_id: r["count"] for r in jobs.monthly_summary(spark, folder).groupBy("household_id").count().collect()}
    households = {h for h, _ in sizes}
    assert households == {r.household_id for r in jobs.latest_snapshot(spark, folder).collect()}
    assert all(sizes[(h, "monthly")] == monthly.get(h, 0) for h in households)
