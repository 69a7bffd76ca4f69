"""Writes texts as compact token-id files and reads them back.

A file set is a table of blocks.  Ids are replaced by their frequency rank, so common
ids are small numbers, and each number takes one to four bytes.  Two bits per id in the
separate ``control`` bytes give the widths, so a block is decoded with one table lookup
per control byte instead of a test per id.  The rank table lies beside the blocks.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashloom.llm.tables import record_batch, slices, stored, text_session, utf8
from cashloom.llm.tokens import tokenizer_path, word_tokenizer

END_ID = 1
WIDTHS = (np.arange(256)[:, None] >> (2 * np.arange(4)) & 3) + 1

PLACE = "part int, block int, start long, doc_ids array<long>, sizes array<int>"
PLACE_FIELDS = [
    ("part", pa.int32()),
    ("block", pa.int32()),
    ("start", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())),
    ("sizes", pa.list_(pa.int32())),
]


def pack_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """(control, data) bytes of unsigned 32-bit numbers."""
    numbers = numbers.astype("<u4")
    codes = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    padded = np.zeros(-(-len(codes) // 4) * 4, np.uint8)
    padded[: len(codes)] = codes
    control = (padded.reshape(-1, 4) << (2 * np.arange(4, dtype=np.uint8))).sum(axis=1, dtype=np.uint8)
    kept = np.arange(4) <= codes[:, None]
    return control.tobytes(), numbers.view(np.uint8).reshape(-1, 4)[kept].tobytes()


def unpack_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The numbers that ``pack_numbers`` wrote."""
    widths = WIDTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    full = np.zeros((count, 4), np.uint8)
    full[np.arange(4) < widths[:, None]] = np.frombuffer(data, np.uint8)
    return full.view("<u4").ravel()


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Encodes every whole text, appends ``end_id`` and writes ``path``/blocks and ``path``/ranks.

    Documents lie in ascending ``doc_id`` order, null ids first; rows with equal ids keep a
    stable order by text.  A null text is empty and has the end id alone.  An empty table
    gives empty files.  Other columns are left out.
    """
    vocabulary = tokenizer or tokenizer_path()
    text_session(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part, block, start = word_tokenizer(vocabulary), TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            data, ends = utf8(batch.column("text"))
            for a, b in slices(ends):
                ids, firsts = known.encode(data, ends[a : b + 1])
                ids = np.insert(ids, firsts[1:], end_id).astype("<u2")
                sizes = np.diff(firsts) + 1
                doc_ids = batch.column("doc_id")[a:b].to_pylist()
                yield record_batch(plain, [part], [block], [start], [doc_ids], [sizes], [ids.tobytes()])
                block, start = block + 1, start + len(ids)

    plain = pa.schema([*PLACE_FIELDS, ("ids", pa.binary())])
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    blocks = stored(ordered.mapInArrow(encode, f"{PLACE}, ids binary"), "token-ids")

    ranks = _frequency_ranks(blocks)
    ranks.write.parquet(os.path.join(path, "ranks"))
    # One row per id of the vocabulary.
    by_rank = np.array([r.id for r in ranks.orderBy("rank").select("id").collect()], np.int64)
    rank_of = np.zeros(1 << 16, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [pack_numbers(rank_of[np.frombuffer(x.as_py(), "<u2")]) for x in batch.column("ids")]
            yield record_batch(coded, *batch.columns[:5], [p[0] for p in packed], [p[1] for p in packed])

    coded = pa.schema([*PLACE_FIELDS, ("control", pa.binary()), ("data", pa.binary())])
    small = blocks.mapInArrow(shrink, f"{PLACE}, control binary, data binary")
    small.write.option("compression", "none").parquet(os.path.join(path, "blocks"))


def _frequency_ranks(blocks: DataFrame) -> DataFrame:
    """(id, n, rank) of every id that occurs, rank 0 the most frequent."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for x in batch.column("ids"):
                totals += np.bincount(np.frombuffer(x.as_py(), "<u2"), minlength=1 << 16)
        found = np.flatnonzero(totals)
        yield record_batch(pa.schema([("id", pa.int32()), ("n", pa.int64())]), found, totals[found])

    counts = blocks.select("ids").mapInArrow(tally, "id int, n long").groupBy("id").agg(F.sum("n").alias("n"))
    # At most one row per id of the vocabulary reaches this window.
    return counts.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), "id")) - 1)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of each document; ``start`` counts the ids of all documents before it."""
    return _read(spark, path, lambda ids: ids.astype("<u4").tobytes(), "ids binary", pa.binary())


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) read from the files; the crc is over 32-bit little-endian ids."""
    read = _read(spark, path, lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), "ids_crc32 long", pa.int64())
    return read.select("doc_id", "start", "n_tokens", "ids_crc32")


def _read(spark: SparkSession, path: str, value, column: str, kind: pa.DataType) -> DataFrame:
    text_session(spark)
    id_of = np.array([r.id for r in spark.read.parquet(os.path.join(path, "ranks")).orderBy("rank").collect()], np.uint32)
    blocks = spark.read.parquet(os.path.join(path, "blocks"))
    length = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, x: total + x)
    parts = blocks.groupBy("part").agg(F.sum(length).alias("n"))
    # One row per written partition.
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["sizes"], np.int64)
                bounds = np.concatenate(([0], np.cumsum(sizes)))
                ids = id_of[unpack_numbers(row["control"], row["data"], int(bounds[-1]))]
                values = [value(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                yield record_batch(schema, row["doc_ids"], row["start"] + row["before"] + bounds[:-1], sizes, values)

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), (column.split()[0], kind)])
    placed = blocks.join(before, "part").select(*[f[0] for f in PLACE_FIELDS], "control", "data", "before")
    return placed.mapInArrow(decode, f"doc_id long, start long, n_tokens long, {column}")
