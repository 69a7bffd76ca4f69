"""Approximate nearest neighbours by low-dimensional projections.

A Gaussian projection to a few dimensions keeps distances up to a chi-square factor.  Each
block of vectors is indexed by a small kd-tree over its projections.  A query takes the
block's vectors in the order of projected distance, measures the true distance of each, and
stops when a better neighbour would, with the wanted probability, have been seen already.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashloom.llm.tables import record_batch, stored, text_session

NEIGHBOURS = 10
DIMENSIONS = 8
CONFIDENCE = 0.97
LEAF = 32
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 2_000


def chi_square(x: float, dimensions: int = DIMENSIONS) -> float:
    """Probability that a chi-square value of an even number of dimensions is at most ``x``."""
    half = x / 2
    return 1 - exp(-half) * sum(half**k / factorial(k) for k in range(dimensions // 2))


def enough(confidence: float = CONFIDENCE) -> float:
    """The chi-square value that is not exceeded with probability ``confidence``."""
    low, high = 0.0, 200.0
    for _ in range(60):
        low, high = ((low + high) / 2, high) if chi_square((low + high) / 2) < confidence else (low, (low + high) / 2)
    return high


class ProjectionTree:
    """A kd-tree over projected vectors that yields its leaves by distance from a query."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        # The same projection everywhere, whatever the block.
        self.projection = np.random.default_rng(7).standard_normal((vectors.shape[1], DIMENSIONS))
        self.points = vectors @ self.projection
        self.root = self._split(np.arange(len(vectors)))

    def _split(self, rows: np.ndarray) -> tuple:
        points = self.points[rows]
        low, high = points.min(axis=0), points.max(axis=0)
        axis = int((high - low).argmax())
        if len(rows) <= LEAF or high[axis] == low[axis]:
            return low, high, rows, None
        order, middle = np.argpartition(points[:, axis], len(rows) // 2), len(rows) // 2
        return low, high, None, (self._split(rows[order[:middle]]), self._split(rows[order[middle:]]))

    def near(self, point: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """(least squared projected distance, rows) of each leaf, nearest first."""
        ties = count()

        def entry(node: tuple) -> tuple:
            gap = np.maximum(np.maximum(node[0] - point, point - node[1]), 0)
            return float(gap @ gap), next(ties), node

        heap = [entry(self.root)]
        while heap:
            distance, _, node = heapq.heappop(heap)
            if node[3] is None:
                yield distance, node[2]
            else:
                for child in node[3]:
                    heapq.heappush(heap, entry(child))

    def search(self, query: np.ndarray, own_row: int | None, k: int, stop: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and true distances of the ``k`` best vectors seen before the stopping test holds."""
        rows, distances = np.zeros(0, np.int64), np.zeros(0)
        for projected, leaf in self.near(query @ self.projection):
            if len(rows) >= k and projected > stop * distances[k - 1] ** 2:
                break
            leaf = leaf[leaf != own_row] if own_row is not None else leaf
            rows = np.concatenate([rows, leaf])
            distances = np.concatenate([distances, np.sqrt(((self.vectors[leaf] - query) ** 2).sum(axis=1))])
            best = np.lexsort((self.ids[rows], distances))[:k]
            rows, distances = rows[best], distances[best]
        return rows, distances


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest other vectors of each query: (query_id, rank, vec_id, score).

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries from its rows.  The
    score is the Euclidean distance in double precision, ties go to the smaller id, and fewer
    candidates give fewer rows.  Rows without an id and vectors that are null, empty, zero or
    hold nulls, NaN or infinities take no part; neither do vectors of another length than the
    query's.  Repeated ids are one vector, the first in the order of its components.
    """
    text_session(vectors.sparkSession)
    values = F.col("embedding").cast("array<double>")
    usable = (F.size(values) > 0) & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.select("vec_id", values.alias("embedding"), is_query.alias("is_query"))
    vectors = vectors.filter(usable & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    vectors = vectors.groupBy("vec_id").agg(F.min(F.struct("embedding", "is_query")).alias("v"))
    vectors = stored(vectors.select("vec_id", "v.*", F.size("v.embedding").alias("length")), "vectors")
    queries = vectors.filter("is_query")
    n_vectors, n_queries = vectors.count(), queries.count()
    blocks, parts = -(-n_vectors // BLOCK_VECTORS) or 1, -(-n_queries // BLOCK_QUERIES) or 1

    # Each block of vectors meets each block of the stated queries once.
    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    indexed = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    indexed = indexed.withColumn("part", numbers(parts))
    asked = queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
    asked = asked.withColumn("block", numbers(blocks))
    keys = ["length", "block", "part"]
    stop = enough()

    def search(index: pa.Table, ask: pa.Table) -> pa.Table:
        if not index.num_rows or not ask.num_rows:
            return schema.empty_table()
        ids = index.column("vec_id").to_numpy()
        tree = ProjectionTree(ids, _matrix(index))
        row_of, out = {v: i for i, v in enumerate(ids.tolist())}, []
        for query_id, query in zip(ask.column("vec_id").to_pylist(), _matrix(ask)):
            rows, distances = tree.search(query, row_of.get(query_id), k, stop)
            out += zip([query_id] * len(rows), ids[rows].tolist(), distances.tolist())
        return pa.Table.from_batches([record_batch(schema, *(zip(*out) if out else [[]] * 3))])

    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    found = indexed.groupBy(keys).cogroup(asked.groupBy(keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    # A query has at most k rows for each block.
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("embedding").combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)
