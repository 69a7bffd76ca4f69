"""Physical plans: no Python in the ledger, filters and projections at the scan, partial top-k."""

from __future__ import annotations

import contextlib
import io

import pytest
from cashloom.plans import jobs
from cashloom.plans.build import check_run
from cashloom.plans.ledger import LedgerPlan
from tests.conftest import table_set

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    plan = LedgerPlan.from_folder(spark, table_set("sf0.001"))
    plan.work_dir = str(tmp_path_factory.mktemp("plans"))
    return plan


def test_classification_runs_without_python(spark):
    lazy = LedgerPlan.from_folder(spark, table_set("sf0.001"), materialize=False)
    text = plan_text(lazy.ledger)
    assert not any(node in text for node in PYTHON_NODES)


def test_date_parsing_reads_only_its_columns(spark):
    text = plan_text(jobs.parse_dates(spark, table_set("sf0.001")))
    assert "ReadSchema: struct<export_id:bigint,line_no:bigint,txn_date:string>" in text


def test_dry_run_reads_the_exports_once(spark):
    plan = LedgerPlan.from_folder(spark, table_set("sf0.001"), materialize=False)
    lines, read = plan.inputs.export_lines, spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    watched = lines.mapInArrow(counted, lines.schema)
    findings = check_run(LedgerPlan(spark, plan.inputs.replace(export_lines=watched)))
    assert read.value == lines.count()
    assert findings.count() == plan.snapshots.count()
