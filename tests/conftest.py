"""Shared fixtures: one local Spark session and the folder of the input table sets."""

from __future__ import annotations

import os

import pytest

from cashloom.session import build_session, checkpoint_root

TABLES = ["households", "export_files", "export_lines", "override_rules", "income_rules", "transfer_rules"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_set(name: str) -> str:
    """Folder of one table set (sf0.001, sf0.01, sf0.1) under TEST_DATA_DIR; odd rows sit beside it."""
    base = data_dir()
    if name == "odd":
        return os.path.join(os.path.dirname(os.path.abspath(base)), "odd") if not os.path.isdir(
            os.path.join(base, "odd")
        ) else os.path.join(base, "odd")
    return os.path.join(base, name)


@pytest.fixture(scope="session")
def spark():
    """Local session; ``spark.checkpoint.dir`` is used as configured, or a private folder when unset."""
    session = build_session(
        "local[4]", "cashloom-tests", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_root(session)
    yield session
    session.stop()
