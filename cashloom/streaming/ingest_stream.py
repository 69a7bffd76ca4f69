"""Streaming ingest: type landed export files as they arrive.

Each micro-batch types its lines (``cashloom.operators.ingest``), drops
verbatim repeats, skips exports already written by an earlier batch (a file
delivered twice) and writes the batch into its own folder of the typed table
(partitioned by month), the quarantine and the seen-exports table.  Progress lives in the stream
checkpoint; a batch replayed after a failure overwrites its own folder and
compares only with earlier batches, so a restart neither loses nor repeats a
file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cashloom.operators.ingest import RAW_COLUMNS, TYPED_COLUMNS, quarantine, typed_columns
from cashloom.sources.stored import read_or_empty
from cashloom.session import skew_safe
from cashloom.streaming.landing import batch_folder, landed_stream

TYPED_SCHEMA = (
    "household_id bigint, export_id bigint, line_no bigint, txn_ts timestamp_ntz, merchant string, "
    "category string, account string, statement string, notes string, tags string, amount decimal(18,2), "
    "valid boolean, month string, batch bigint"
)


SEEN_SCHEMA = "export_id bigint, batch bigint"


def typed_table(spark: SparkSession, typed_dir: str) -> DataFrame:
    """The typed table written so far, with the ingest columns."""
    return read_or_empty(spark, typed_dir, TYPED_SCHEMA).select(*TYPED_COLUMNS)


def typed_lines(batch: DataFrame) -> DataFrame:
    """The typed lines of a micro-batch, verbatim repeats dropped; only those for the quarantine have their raw text.

    File names and headers, which every landed row repeats, stay out of the shuffle.
    """
    lines = batch.where(F.col("line_no").isNotNull()).select(
        *typed_columns(), *[F.col(c).alias(f"raw_{c}") for c in RAW_COLUMNS]
    )
    raw = [F.when(~F.col("valid"), F.col(f"raw_{c}")).alias(f"raw_{c}") for c in RAW_COLUMNS]
    return lines.select(*TYPED_COLUMNS, *raw).distinct()


def ingest_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Types one micro-batch into its own folders of the typed, quarantine and seen-exports tables.

    The seen-exports table holds one row per export, so skipping re-delivered
    files reads export ids, not the typed lines written so far.
    """
    spark = batch.sparkSession
    typed_dir, quarantine_dir, seen_dir = (os.path.join(out_dir, d) for d in ("typed", "quarantine", "exports"))
    typed = typed_lines(batch)
    seen = read_or_empty(spark, seen_dir, SEEN_SCHEMA).where(F.col("batch") < batch_id).select("export_id")
    typed = typed.join(seen, "export_id", "left_anti").persist()
    typed.select(*TYPED_COLUMNS).write.mode("overwrite").partitionBy("month").parquet(
        batch_folder(typed_dir, batch_id)
    )
    quarantine(typed).write.mode("overwrite").parquet(batch_folder(quarantine_dir, batch_id))
    batch.select("export_id").distinct().join(seen, "export_id", "left_anti").write.mode("overwrite").parquet(
        batch_folder(seen_dir, batch_id)
    )
    typed.unpersist()


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Starts the ingest stream; ``out_dir`` receives ``typed``, ``quarantine`` and ``exports``."""
    skew_safe(spark)
    writer = (
        landed_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, out_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
