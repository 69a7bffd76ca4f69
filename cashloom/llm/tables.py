"""Table helpers of the text operators: stored intermediates, row keys and Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashloom.session import new_work_dir, skew_safe

ROWS_PER_BATCH = 500


def text_session(spark: SparkSession) -> SparkSession:
    """Applies skew-safe shuffles and small Arrow batches, since one text can be megabytes long.

    Shuffle files are removed as soon as the query that wrote them ends: the operators store what
    later steps read, and the shuffles of many steps would take several times the room of the texts.
    """
    skew_safe(spark)
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    return spark


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` under ``spark.checkpoint.dir`` and returns the written table.

    Later steps read files that outlive any executor instead of repeating the work.
    """
    path = new_work_dir(df.sparkSession, name)
    # Texts take much less room with zstd.
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed(docs: DataFrame) -> DataFrame:
    """(doc_key, doc_id, text) of ``docs``; a null text is empty, other columns are left out.

    The key covers id and text, so repeated ids with different texts stay apart and
    verbatim repeated rows share one key.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(row_key().alias("doc_key"), "doc_id", text.alias("text"))


def row_key() -> Column:
    return F.xxhash64(F.col("doc_id"), F.coalesce(F.col("text"), F.lit("")))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its row offsets, without copying row by row."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), ends


def slices(offsets: np.ndarray, limit: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Cuts rows into runs of about ``limit`` bytes; a longer row is a run of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(rows, max(first + 1, last))
        yield first, last
        first = last


def record_batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A batch of ``columns`` in the order and types of ``schema``."""
    arrays = [
        c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, type=f.type) for c, f in zip(columns, schema)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
