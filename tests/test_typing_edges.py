"""Typing of unusual cells, and stored plans after a table changes."""

from __future__ import annotations

import os

from cashloom.functions.dates import parse_txn_date
from cashloom.functions.money import parse_amount
from cashloom.plans import jobs
from cashloom.sources.tables import SCHEMAS
from tests.conftest import table_set


def test_unusual_dates_and_amounts(spark):
    # Made-up cells.
    cells = ["2026-01-05 10:15:60", "\u00a02026-01-05\u00a0", "5.", ".5", "\u00a07.25 "]
    df = spark.createDataFrame([(c,) for c in cells], "cell string")
    got = df.select(parse_txn_date("cell").cast("string"), parse_amount("cell").cast("string")).collect()
    assert [tuple(r) for r in got] == [
        (None, None), ("2026-01-05 00:00:00", None), (None, "5.00"), (None, None), (None, "7.25")
    ]


def test_a_changed_table_shows_in_the_next_query(spark, tmp_path):
    for name in SCHEMAS:
        spark.read.parquet(os.path.join(table_set("sf0.001"), f"{name}.parquet")).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert jobs.monthly_summary(spark, str(tmp_path)).count() > 0
    spark.createDataFrame([], SCHEMAS["export_files"]).write.mode("overwrite").parquet(str(tmp_path / "export_files.parquet"))
    assert jobs.monthly_summary(spark, str(tmp_path)).count() == 0


def test_every_household_with_a_snapshot_has_a_document(spark):
    folder = table_set("sf0.001")
    documents = {r.household_id for r in jobs.report_document(spark, folder).select("household_id").collect()}
    assert documents == {r.household_id for r in jobs.latest_snapshot(spark, folder).collect()}
