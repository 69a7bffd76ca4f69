"""The batch ledger plan: inputs to classified ledger and its shared aggregates.

``LedgerPlan`` wires the operators in their fixed stage order (snapshot,
dedup, scope, overrides, transfers, inflow labels) and stores the intermediate
results every report reads:

* ``marked``: the de-duplicated lines of each household's snapshot, each with
  its scope, corrected category and transfer flag,
* ``ledger``: the classified ledger, partitioned by month,
* ``cube``: the (household, month, flow, category, income source) pre-aggregate.

Stored tables cut the lineage, so a lost executor recomputes from the last
written table rather than from the raw exports, and each table is computed
once however many reports read it.  With ``work_dir=None`` the plan stays lazy
and nothing is written (the dry run).
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashloom.operators.classify import MARKS, corrected_lines, label_lines, mark_lines
from cashloom.operators.dedup import dedup_first
from cashloom.operators.ingest import type_lines
from cashloom.operators.profiles import household_profiles
from cashloom.operators.reports import flow_cube, merchant_cube
from cashloom.operators.snapshots import LANDING_ROOT, latest_snapshot
from cashloom.sources.tables import SCHEMAS, LedgerInputs
from cashloom.session import new_work_dir, skew_safe


class LedgerPlan:
    def __init__(
        self,
        spark: SparkSession,
        inputs: LedgerInputs,
        work_dir: str | None = None,
        landing_root: str = LANDING_ROOT,
        snapshots: DataFrame | None = None,
        history: DataFrame | None = None,
        keys: tuple[str, ...] = ("household_id",),
        strict_dates: bool = False,
        stored: tuple[str, ...] = ("marked", "classified_ledger", "flow_cube", "merchant_cube"),
    ):
        self.keys = keys
        self.stored = stored
        self.strict_dates = strict_dates
        self.spark = skew_safe(spark)
        self.inputs = inputs
        self.work_dir = work_dir
        self.landing_root = landing_root
        self._snapshots = snapshots
        self._history = history
        self.reports_dir: str | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, materialize: bool = True, **kw) -> "LedgerPlan":
        """A plan over the tables in ``folder``; stored tables go to a fresh folder under the checkpoint root."""
        work = new_work_dir(spark, "ledger") if materialize else None
        return cls(spark, LedgerInputs.from_folder(spark, folder), work_dir=work, **kw)

    def store(self, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        """Writes ``df`` once under the work folder and returns the stored table.

        Only the stages named in ``stored`` are written; the others stay lazy.

        A table partitioned by month is first range-partitioned on (month,
        household, file, line), so each task writes one or two month folders
        instead of one file per month, and a household-month larger than a
        task is still split by line number.
        """
        if self.work_dir is None or name not in self.stored:
            return df
        path = os.path.join(self.work_dir, name)
        if partition_by:
            df = df.repartitionByRange(partition_by, *dict.fromkeys([*self.keys, "export_id", "line_no"]))
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    @cached_property
    def profiles(self) -> DataFrame:
        i = self.inputs
        return household_profiles(i.households, i.override_rules, i.income_rules, i.transfer_rules)

    @cached_property
    def snapshots(self) -> DataFrame:
        """(household_id, export_id, file_path, modified_ts) of each snapshot."""
        if self._snapshots is not None:
            return self._snapshots
        return latest_snapshot(self.inputs.export_files, self.landing_root)

    @cached_property
    def snapshot_lines(self) -> DataFrame:
        """Typed lines of the snapshot files, verbatim repeats included."""
        chosen = self.snapshots.select("export_id")
        lines = self.inputs.export_lines.join(chosen, "export_id", "left_semi")
        files = self.inputs.export_files.join(chosen, "export_id", "left_semi")
        return type_lines(lines, files.hint("shuffle_hash"), strict_dates=self.strict_dates)

    @cached_property
    def marked(self) -> DataFrame:
        """The lines to classify, each with its scope and corrections.

        Those are the lines of ``history`` (merged exports) if given, else of the snapshots.  Snapshot
        lines are shuffled once, by file: there they meet the file's header, lose their repeats and meet
        the profile of the file's household.  Hash joins with these small tables need no sort of the lines.
        """
        if self._history is not None:
            return self.store(mark_lines(self._history, self.profiles), "marked")
        # Notes and tags take no part in the ledger, so they stay out of the shuffle.
        lines = dedup_first(self.snapshot_lines.drop("notes", "tags"))
        profiles = self.snapshots.select("household_id", "export_id").join(self.profiles, "household_id")
        return self.store(mark_lines(lines, profiles.hint("shuffle_hash"), on="export_id"), "marked")

    @cached_property
    def deduped(self) -> DataFrame:
        """The lines to classify as they stand in the exports."""
        return self.marked.drop(*MARKS)

    @cached_property
    def corrected(self) -> DataFrame:
        """In-scope lines with corrected categories and transfer flags."""
        return corrected_lines(self.marked)

    @cached_property
    def ledger(self) -> DataFrame:
        """Classified ledger (``LEDGER_COLUMNS`` plus audit columns), partitioned by month."""
        return self.store(label_lines(self.corrected, self.profiles, self.keys), "classified_ledger", partition_by="month")

    @cached_property
    def cube(self) -> DataFrame:
        return self.store(flow_cube(self.ledger, self.keys), "flow_cube")

    @cached_property
    def merchants(self) -> DataFrame:
        return self.store(merchant_cube(self.ledger, self.keys), "merchant_cube")

    @contextmanager
    def kept_in_cache(self) -> Iterator["LedgerPlan"]:
        """Keeps the stages that later ones read several times in the executors' memory or on their disks.

        For plans that store nothing: the exports are then read once.
        """
        names = ("marked", "ledger", "cube")
        stages = [getattr(self, name).persist(StorageLevel.MEMORY_AND_DISK) for name in names]
        try:
            yield self
        finally:
            for stage in reversed(stages):
                stage.unpersist()

    @cached_property
    def household_settings(self) -> DataFrame:
        """Households having a snapshot, with their display settings."""
        return self.snapshots.select("household_id").join(
            self.profiles.select("household_id", "hidden_income_label", "pinned_income_label"), "household_id", "left"
        )


_PLANS: dict[tuple, tuple[tuple, LedgerPlan]] = {}


def tables_version(spark: SparkSession, folder: str) -> tuple:
    """A summary of the names, sizes and modification times of the input tables' files."""
    paths = [f"{folder}/{name}.parquet" for name in SCHEMAS]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    mark = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    return tuple(files.agg(F.count("*"), F.sum(mark)).first())


def plan_for(spark: SparkSession, folder: str) -> LedgerPlan:
    """The session's stored plan for the tables in ``folder``, built again when a table's files change."""
    key, version = (spark.sparkContext.applicationId, folder), tables_version(spark, folder)
    if key not in _PLANS or _PLANS[key][0] != version:
        _PLANS[key] = version, LedgerPlan.from_folder(spark, folder)
    return _PLANS[key][1]
