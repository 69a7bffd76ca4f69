"""Short codes for vectors: each part of a vector is named by its nearest codebook entry.

The codebooks come from Lloyd's rounds in whole numbers.  Parts of vectors live in cells, one for
each part position, codebook entry and salt; a cell stays in the same partition in every round.  The
partition that owns a cell sums its members to move the entry, and only parts whose nearest entry
changed travel in the next shuffle.  The salt splits an entry that most vectors share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from cashloom.session import checkpoint_root

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Parts in one cell, about, if all vectors share an entry.
CELL_ROWS = 50_000
BLOCK_ROWS = 8_192
# After so many rounds the members are written, so that a lost executor repeats no earlier round.
WRITTEN_ROUND = 3

Cell = tuple[int, int, int]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """The rows of ``vectors`` whose ``embedding`` can be coded.

    Vectors that are null, empty or hold nulls, NaN or infinities are left out, and so are vectors
    whose length is not the most common one.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.filter((F.size("embedding") > 0) & usable)
    lengths = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).head(1)
    if lengths and lengths[0].n % PARTS:
        raise ValueError(f"vectors of {lengths[0].n} components cannot be cut into {PARTS} equal parts")
    return vectors.filter(F.size("embedding") == (lengths[0].n if lengths else PARTS))


def whole_parts(column: pa.Array) -> np.ndarray:
    """Vectors as whole numbers, by row, part and component: the components times ``SCALE``, rounded down.

    Components are held within a bound that keeps all distances within 64 bits: 2 ** 26 for 64 components.
    """
    if not len(column):
        return np.zeros((0, PARTS, 1), np.int32)
    values = column.flatten().to_numpy().astype(float)
    bound = 2.0 ** ((60 - (len(values) // len(column)).bit_length()) // 2)
    return np.floor(np.clip(values * SCALE, -bound, bound)).astype(np.int32).reshape(len(column), PARTS, -1)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest of ``entries`` for each part, the lower one of equals, and its squared distance."""
    parts = parts.astype(np.int64)
    distances = np.stack([((parts - entry) ** 2).sum(axis=1) for entry in entries], axis=1)
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(parts)), best]


def place(cell: Cell) -> int:
    """Spreads the cells of one entry over neighbouring partitions."""
    position, entry, salt = cell
    return (position * ENTRIES + entry) * 7919 + salt


def merged(members: Iterable[tuple[Cell, np.ndarray]]) -> Iterator[tuple[Cell, np.ndarray]]:
    """Joins the small blocks of a cell to blocks of about ``BLOCK_ROWS``."""
    waiting: dict[Cell, list[np.ndarray]] = {}
    for cell, block in members:
        blocks = waiting.setdefault(cell, [])
        blocks.append(block)
        if sum(map(len, blocks)) >= BLOCK_ROWS:
            yield cell, np.concatenate(waiting.pop(cell))
    for cell, blocks in waiting.items():
        yield cell, np.concatenate(blocks)


def assigned(codebooks: np.ndarray):
    """A task that gives each member its nearest entry: (cell, whether the cell is a new one, members)."""

    def assign(members: Iterable[tuple[Cell, np.ndarray]]) -> Iterator[tuple[Cell, bool, np.ndarray]]:
        for (position, owner, salt), block in merged(members):
            best, _ = nearest(block, codebooks[position])
            for entry in np.unique(best).tolist():
                yield (position, entry, salt), entry != owner, block[best == entry]

    return assign


def totals(members: Iterable[tuple[Cell, np.ndarray]]) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Sum and count of the members of each entry that live in this partition."""
    out: dict[tuple[int, int], np.ndarray] = {}
    for (position, entry, _), block in members:
        found = np.append(block.sum(axis=0, dtype=np.int64), len(block))
        out[position, entry] = out.get((position, entry), 0) + found
    yield from out.items()


def fit_codebooks(vectors: DataFrame) -> np.ndarray:
    """Codebooks of usable ``vectors`` (vec_id, embedding), by part, entry and component.

    They start as the vectors of the smallest ids, of which a repeated one counts once, with its first
    vector in the order of components.  Fewer vectors than entries give fewer entries.
    """
    first = vectors.groupBy("vec_id").agg(F.min("embedding").alias("v")).orderBy("vec_id").limit(ENTRIES).toArrow()
    codebooks = whole_parts(first.column("v").combine_chunks()).transpose(1, 0, 2).astype(np.int64)
    if not first.num_rows:
        return codebooks
    spark = vectors.sparkSession
    checkpoint_root(spark)
    width = codebooks.shape[2]
    salts = -(-vectors.count() // CELL_ROWS)
    partitions = max(spark.sparkContext.defaultParallelism, PARTS * salts)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([whole_parts(batch.column(0)).tobytes()])], ["block"])

    def cells(number: int, rows: Iterator[Row]) -> Iterator[tuple[Cell, np.ndarray]]:
        for k, row in enumerate(rows, number):
            block = np.frombuffer(row.block, np.int32).reshape(-1, PARTS, width)
            for position in range(PARTS):
                yield (position, -1, k % salts), block[:, position]

    members = vectors.select("embedding").mapInArrow(blocks, "block binary").rdd.mapPartitionsWithIndex(cells)
    before = None
    for number in range(ROUNDS):
        found = members.mapPartitions(assigned(codebooks), True).persist(StorageLevel.MEMORY_AND_DISK)
        moved = found.filter(lambda m: m[1]).map(lambda m: (m[0], m[2])).partitionBy(partitions, place)
        # The first round deals out all parts; later ones leave those that keep their entry where they are.
        stayed = found.filter(lambda m: not m[1]).mapPartitions(lambda ms: ((m[0], m[2]) for m in ms), True)
        members = stayed.union(moved) if number else moved
        if number == WRITTEN_ROUND:
            members.checkpoint()
        codebooks = codebooks.copy()
        for (position, entry), total in members.mapPartitions(totals).reduceByKey(np.add, PARTS).collect():
            codebooks[position, entry] = total[:-1] // total[-1]
        if before:
            before.unpersist()
        before = found
    before.unpersist()
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Usable ``vectors`` without ``embedding``, with their ``code`` and its ``error``.

    The code is an array with the index of the nearest entry for each part; the error is the squared
    distance of the whole vector from these entries.  Columns of these names are replaced.
    """
    kept = [c for c in vectors.columns if c not in ("embedding", "code", "error")]
    schema = vectors.select(kept).schema.add("code", ArrayType(IntegerType())).add("error", "long")

    def nearest_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = whole_parts(batch.column("embedding"))
            found = [nearest(parts[:, k], codebooks[k]) for k in range(PARTS)] if len(parts) else []
            code = np.stack([best for best, _ in found], axis=1).astype(np.int32) if found else np.zeros(0, np.int32)
            error = sum(distance for _, distance in found) if found else np.zeros(0, np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(parts) + 1, dtype=np.int32) * PARTS), code.ravel())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), lists, pa.array(error)], schema.names)

    return vectors.mapInArrow(nearest_entries, schema)


def with_label_error(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``, the error summed over all rows of the same ``label``; nulls are one label."""
    sums = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("same"))).drop("same")


def fingerprint(codebooks: np.ndarray) -> str:
    """A digest of the codebooks' components as decimal numbers in order."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
