"""Packs documents into training sequences of a fixed length with little padding.

Only the number of pieces of each length matters for the packing, so the plan is made on
a histogram with one entry per possible length, whatever the size of the corpus, and
every piece then finds its place from its length and its number among the pieces of
that length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashloom.llm.tables import record_batch, slices, stored, text_session, utf8
from cashloom.llm.tokens import tokenizer_path, word_tokenizer

SEQUENCE_TOKENS = 4096
END_ID = 1
PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long, part int, seq long"


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Places every document's tokens, ended by ``end_id``, in sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece (from 0), start (the document's tokens before
    it), length, ids_crc32, sequence_id and offset in that sequence.  Only documents longer
    than a sequence are cut.  A null or empty text is one piece that holds the end id.
    Null ids and repeated rows are packed like any other row; other columns are left out.
    """
    path = tokenizer or tokenizer_path()
    text_session(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part = word_tokenizer(path), TaskContext.get().partitionId()
        seen = Counter()
        for batch in batches:
            data, ends = utf8(batch.column("text"))
            doc_ids = batch.column("doc_id").to_pylist()
            rows = []
            for a, b in slices(ends):
                ids, firsts = known.encode(data, ends[a : b + 1])
                for doc_id, s, e in zip(doc_ids[a:b], firsts[:-1].tolist(), firsts[1:].tolist()):
                    own = np.append(ids[s:e], end_id).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        span = own[start : start + capacity]
                        rows.append((doc_id, piece, start, len(span), zlib.crc32(span.tobytes()), part, seen[len(span)]))
                        seen[len(span)] += 1
            yield record_batch(schema, *(zip(*rows) if rows else [[]] * 7))

    schema = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32())]
        + [("ids_crc32", pa.int64()), ("part", pa.int32()), ("seq", pa.int64())]
    )
    pieces = stored(docs.select("doc_id", "text").mapInArrow(cut, PIECES), "pieces")
    return place_pieces(pieces, capacity)


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds sequence_id and offset to ``pieces``, which number each length's pieces by (part, seq)."""
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    # Per length, one row for each partition of the pieces.
    order = Window.partitionBy("length").orderBy("part")
    before = counts.select("part", "length", (F.sum("n").over(order) - F.col("n")).alias("before"))
    # One row per length, at most ``capacity`` of them.
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row.length] = row.n
    keys, numbers, offsets = slots(plan_sequences(histogram))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, seq, earlier = (batch.column(c).to_numpy() for c in ("length", "seq", "before"))
            own = slot_key(length, seq + earlier)
            at = np.searchsorted(keys, own, side="right") - 1
            yield record_batch(schema, *batch.columns[:5], numbers[at] + own - keys[at], offsets[at])

    schema = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64())]
        + [("ids_crc32", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
    )
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "seq", "before"]
    return (
        pieces.join(before, ["part", "length"])
        .select(*columns)
        .mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
    )


def slot_key(length, number):
    return (np.asarray(length, np.int64) << 48) + number


def slots(plan: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted slot keys with the first sequence and the offset of each run of equal slots."""
    used, first, rows = Counter(), 0, []
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((int(slot_key(length, used[length])), first, offset))
            used[length] += times
            offset += length
        first += times
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 3).T)


def plan_sequences(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths with the number of sequences that use each.

    ``histogram[n]`` pieces of n tokens are available and the capacity is its last index.
    Starting with the longest piece, a gap is closed by one, two or three pieces that fill it
    exactly; where no such combination is left, the longest piece that fits goes in and the
    search goes on with the smaller gap.  Each combination is repeated until one of its lengths
    runs short, so the plan's size depends on the capacity alone.
    """
    left, capacity, plan = histogram.copy(), len(histogram) - 1, []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            chosen, gap = [longest], capacity - longest
            left[longest] -= 1
            while gap:
                filling = exact_filling(left, gap)
                if not filling:
                    fitting = np.flatnonzero(left[1 : gap + 1])
                    if not len(fitting):
                        break
                    filling = [int(fitting[-1]) + 1]
                for n in filling:
                    left[n] -= 1
                chosen += filling
                gap -= sum(filling)
            more = min(int(left[n]) // uses for n, uses in Counter(chosen).items())
            for n in chosen:
                left[n] -= more
            plan.append((tuple(chosen), more + 1))
    return plan


def exact_filling(left: np.ndarray, gap: int) -> list[int]:
    """One, two or three available lengths that add up to ``gap``, or none."""
    if left[gap]:
        return [gap]
    if pair := exact_pair(left, gap):
        return pair
    for first in (np.flatnonzero(left[1 : gap - 1]) + 1)[::-1].tolist():
        if 3 * first < gap:
            break
        left[first] -= 1
        pair = exact_pair(left, gap - first)
        left[first] += 1
        if pair:
            return [first, *pair]
    return []


def exact_pair(left: np.ndarray, gap: int) -> list[int]:
    half = gap // 2
    if half < 1:
        return []
    both = (left[1 : half + 1] > 0) & (left[gap - 1 : gap - half - 1 : -1] > 0)
    if 2 * half == gap and left[half] < 2:
        both[half - 1] = False
    small = int(both.argmax()) + 1
    return [gap - small, small] if both[small - 1] else []
