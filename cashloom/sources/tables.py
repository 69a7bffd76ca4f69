"""The landed input tables, read with fixed schemas.

Six tables describe a landing area of bank exports and the households' rule
sets: ``households``, ``export_files`` (one row per landed file),
``export_lines`` (one row per CSV data line, all cells as raw text) and the
rule tables ``override_rules``, ``income_rules`` and ``transfer_rules``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "households": "household_id bigint, label string, created_ts timestamp_ntz, tracked_accounts array<string>, "
    "include_years array<int>, hidden_income_label string, pinned_income_label string",
    "export_files": "export_id bigint, household_id bigint, file_path string, file_name string, header array<string>, "
    "modified_ts timestamp_ntz, landed_ts timestamp_ntz, size_bytes bigint, origin string",
    "export_lines": "export_id bigint, line_no bigint, txn_date string, merchant string, category string, "
    "account string, original_statement string, notes string, amount string, tags string",
    "override_rules": "rule_id bigint, household_id bigint, priority int, merchants array<string>, "
    "from_category string, to_category string",
    "income_rules": "rule_id bigint, household_id bigint, priority int, statement_contains array<string>, "
    "merchant_contains string, merchant_exact string, label string",
    "transfer_rules": "rule_id bigint, household_id bigint, kind string, value string",
}


@dataclass(frozen=True)
class LedgerInputs:
    households: DataFrame
    export_files: DataFrame
    export_lines: DataFrame
    override_rules: DataFrame
    income_rules: DataFrame
    transfer_rules: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, fmt: str = "parquet") -> "LedgerInputs":
        """Reads ``<folder>/<table>.parquet`` for each table, with the schemas above."""
        frames = {
            name: spark.read.schema(schema).format(fmt).load(os.path.join(folder, f"{name}.{fmt}"))
            for name, schema in SCHEMAS.items()
        }
        return cls(**frames)

    def replace(self, **frames: DataFrame) -> "LedgerInputs":
        return LedgerInputs(**{**self.__dict__, **frames})
