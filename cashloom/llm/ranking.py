"""Ranks whole texts for search items by weighted terms, in exact whole numbers.

Documents become sparse rows of the items' terms.  Tasks multiply dense tiles of item weights with
dense tiles of document impacts through BLAS; every partial sum stays below 2 ** 53, so float64 holds
it exactly, and equal scores are true ties.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashloom.llm.tables import stored, text_session

RANKS = 10
# Items searched at once; their terms and weights go to every task.
PASS_ITEMS = 500
TILE_TERMS = 1024
TILE_DOCS = 512
# Groups in which a first choice is made before an item's documents meet in one task.
GROUPS = 64

# Terms are runs of letters and digits; every character outside ASCII counts as a letter.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
BREAK = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
PIECE = 1 << 20
IMPACT_SCALE = 1_000_000_000
MOST_IMPACT = 1_000_000


def term_counts(text: bytes) -> Counter[bytes]:
    """How often each term occurs in a UTF-8 text, A-Z as a-z; long texts are read piece by piece."""
    counts: Counter[bytes] = Counter()
    at = 0
    while at < len(text):
        end = BREAK.search(text, at + PIECE)
        end = end.start() if end else len(text)
        counts.update(TERM.findall(text[at:end].lower()))
        at = end
    return counts


def item_terms(items: DataFrame) -> list[tuple[int, bytes, int]]:
    """(item_id, term, repeats) of ``items``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (item, term, n)
                for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist())
                for term, n in term_counts((text or "").encode()).items()
            ]
            columns = zip(*rows) if rows else ([], [], [])
            types = (pa.int64(), pa.binary(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["item_id", "term", "n"])

    return [tuple(r) for r in items.mapInArrow(count, "item_id long, term binary, n long").collect()]


def document_terms(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_terms, terms, counts): the number of all terms, and the known ones with their counts."""
    names = ["doc_id", "n_terms", "terms", "counts"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column("text"):
                counts = term_counts(text.as_buffer().to_pybytes() if text.is_valid else b"")
                sizes.append(counts.total())
                found.append([(terms[t], n) for t, n in counts.items() if t in terms])
            columns = [[[pair[k] for pair in pairs] for pairs in found] for k in (0, 1)]
            arrays = [pa.array(sizes, pa.int64()), pa.array(columns[0], pa.list_(pa.int32())), pa.array(columns[1], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], names)

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<long>")


def weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of ``documents`` hold."""
    return floor(1000 * log((2 * documents + 2) / (2 * holding + 1)))


def weight_tiles(weights: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """``weights`` (item, term) cut into tiles of terms whose partial sums fit float64, with their first term.

    An item that repeats one term some hundred thousand times leaves no such tile; whole numbers of
    64 bits are multiplied then.
    """
    width = min(TILE_TERMS, (1 << 53) // (MOST_IMPACT * max(1, int(weights.max(initial=1)))))
    kind = float if width else np.int64
    width = width or TILE_TERMS
    return [(k, weights[:, k : k + width].astype(kind)) for k in range(0, weights.shape[1], width)]


def best_rows(scores: np.ndarray, ids: np.ndarray, ranks: int) -> np.ndarray:
    """Places of the highest ``scores`` above 0, equal ones by ascending id; no tie at the border is lost."""
    places = np.flatnonzero(scores > 0)
    if len(places) > ranks:
        border = np.partition(scores[places], -ranks)[-ranks]
        places = places[scores[places] >= border]
    return places[np.lexsort((ids[places], -scores[places]))][:ranks]


def rank_documents(docs: DataFrame, items: DataFrame, ranks: int = RANKS) -> DataFrame:
    """The ``ranks`` best documents of each item: (item_id, rank, doc_id, score).

    ``docs`` has doc_id and text, ``items`` item_id and text.  All texts are searched whole.  Items
    without a term in common with any document have no rows.  Rows without an id are left out; repeated
    documents count and rank like others, and a repeated item is one, with its first text in binary order.
    """
    text_session(docs.sparkSession)
    docs = docs.filter(F.col("doc_id").isNotNull())
    items = items.filter(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.min("text").alias("text"))
    ids = [r.item_id for r in items.select("item_id").orderBy("item_id").toLocalIterator()]
    found = []
    for k in range(0, max(1, len(ids)), PASS_ITEMS):
        within = F.col("item_id").between(ids[k], ids[min(k + PASS_ITEMS, len(ids)) - 1]) if ids else F.lit(False)
        found.append(_one_pass(docs, items.filter(within), ranks))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _one_pass(docs: DataFrame, items: DataFrame, ranks: int) -> DataFrame:
    counted = item_terms(items)
    item_ids = np.array(sorted({item for item, _, _ in counted}), np.int64)
    terms = {term: k for k, term in enumerate(sorted({term for _, term, _ in counted}))}
    rows = stored(document_terms(docs, terms), "document-terms")
    n_docs, n_terms = rows.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).head()
    holding = dict(rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.zeros((len(item_ids), len(terms)), np.int64)
    for item, term, n in counted:
        weights[np.searchsorted(item_ids, item), terms[term]] = n * weight(n_docs, holding.get(terms[term], 0))
    tiles = weight_tiles(weights)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(item_ids)
        for batch in batches:
            for k in range(0, batch.num_rows, TILE_DOCS):
                part = batch.slice(k, TILE_DOCS)
                ids = part.column("doc_id").to_numpy()
                scores = tile_scores(part, tiles, len(item_ids), n_docs, n_terms)
                for item, (old_ids, old_scores) in enumerate(best):
                    places = best_rows(scores[item], ids, ranks)
                    both = np.append(old_ids, ids[places]), np.append(old_scores, scores[item, places])
                    places = best_rows(both[1], both[0], ranks)
                    best[item] = both[0][places], both[1][places]
        sizes = [len(ids) for ids, _ in best]
        columns = [np.repeat(item_ids, sizes), *(np.concatenate(c) if best else np.zeros(0, np.int64) for c in zip(*best))]
        if best:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item_id", "doc_id", "score"])

    found = rows.select("doc_id", "n_terms", "terms", "counts").mapInArrow(search, "item_id long, doc_id long, score long")
    order = [F.desc("score"), F.asc("doc_id")]
    group = F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS))
    first = F.row_number().over(Window.partitionBy("item_id", "group").orderBy(*order))
    found = found.withColumn("group", group).withColumn("rank", first).filter(F.col("rank") <= ranks)
    last = F.row_number().over(Window.partitionBy("item_id").orderBy(*order))
    found = found.withColumn("rank", last).filter(F.col("rank") <= ranks)
    return found.select("item_id", "rank", "doc_id", "score")


def tile_scores(part: pa.RecordBatch, tiles: list, items: int, n_docs: int, n_terms: int) -> np.ndarray:
    """Score of each item for each document of a tile."""
    lists = part.column("terms")
    doc = np.repeat(np.arange(part.num_rows), np.diff(lists.offsets.to_numpy()))
    term, count = lists.flatten().to_numpy(), part.column("counts").flatten().to_numpy()
    length = 25 + 75 * part.column("n_terms").to_numpy() * n_docs // max(1, n_terms)
    impact = IMPACT_SCALE * count // (1000 * count + 8 * length[doc])
    order = np.argsort(term, kind="stable")
    doc, term, impact = doc[order], term[order], impact[order]
    scores = np.zeros((items, part.num_rows), np.int64)
    for first, weights in tiles:
        a, b = np.searchsorted(term, [first, first + weights.shape[1]])
        impacts = np.zeros((weights.shape[1], part.num_rows), weights.dtype)
        impacts[term[a:b] - first, doc[a:b]] = impact[a:b]
        scores += (weights @ impacts).astype(np.int64)
    return scores
