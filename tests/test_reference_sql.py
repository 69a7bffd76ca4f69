"""Every query with reference SQL returns the same rows in Spark and in DuckDB."""

from __future__ import annotations

import pytest

from cashloom.operators.reference_sql import REFERENCE_SQL
from cashloom.plans import jobs
from tests.conftest import table_set
from tests.helpers import diff, duck, rows_of_spark, rows_of_sql


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, tables, name):
    folder = table_set(tables)
    df = getattr(jobs, name)(spark, folder)
    got = rows_of_spark(df)
    want = rows_of_sql(duck(folder), REFERENCE_SQL[name], df.columns)
    assert got == want, diff(got, want)
