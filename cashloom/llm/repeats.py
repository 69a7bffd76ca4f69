"""Removes long byte strings that occur more than once in a text collection.

Every string of ``length`` bytes holds one anchor: the 128-byte block in it with the
smallest hash.  Equal strings have equal anchors at the same place, so only texts around
an anchor that occurs twice are compared, and each comparison is local to one anchor.
Equal surroundings are counted with an aggregate; the distinct ones are put in suffix
order, and the longest-previous-factor array of that order shows which of their strings
occurred before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashloom.llm.hashing import BASE, mix, runs, window_minima
from cashloom.llm.tables import keyed, record_batch, slices, stored, text_session, utf8

LENGTH = 400
ANCHOR_BYTES = 128
# Distinct surroundings of one anchor that a task compares at once; windows of larger groups are counted instead.
GROUP_ROWS = 4000
BLOCK_BYTES = 1 << 22


def repeated_spans(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """(doc_key, spans) of the bytes covered by strings of ``length`` bytes that occur more than once.

    ``docs`` comes from ``keyed``.  ``spans`` lists byte ranges, possibly overlapping.  With
    ``keep_first`` the earliest occurrence, by doc_id and position, is no repeat.  Texts
    shorter than ``length`` have no spans.
    """
    anchors = stored(docs.mapInArrow(_find_anchors(length), ANCHORS), "anchors")
    # Stored on its own, so that the join below can split an anchor that many texts share.
    again = anchors.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    again = stored(again, "repeated-anchors")
    shared = stored(anchors.join(again, "anchor", "left_semi"), "shared-anchors")

    place = F.struct("doc_id", "doc_key", "begin", "windows")
    regions = stored(
        shared.groupBy("anchor", "region").agg(F.count("*").alias("n"), F.min(place).alias("first")), "regions"
    )
    whole = shared.join(regions.filter("n > 1").select("anchor", "region", "first"), ["anchor", "region"])
    if keep_first:
        whole = whole.filter(F.struct("doc_key", "begin") != F.struct("first.doc_key", "first.begin"))
    whole = whole.select("doc_key", "begin", (F.col("begin") + F.col("windows") + length - 1).alias("end"))

    groups = regions.groupBy("anchor").agg(F.count("*").alias("regions")).filter("regions > 1")
    open_regions = regions.join(groups, "anchor").select("anchor", "regions", "first.*")
    texts = _cut_regions(docs, open_regions, length)
    small = (
        texts.filter(F.col("regions") <= GROUP_ROWS)
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id", "doc_key", "begin")
        .mapInArrow(_compare_suffixes(length, keep_first), SPAN)
    )
    large = _count_windows(texts.filter(F.col("regions") > GROUP_ROWS), length, keep_first)
    spans = whole.union(small).union(large)
    return spans.groupBy("doc_key").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """Each document with its repeated bytes removed: (doc_id, n_bytes, n_removed, n_spans, kept, removed).

    ``kept`` is the remaining UTF-8 text as bytes, since a cut may split a character, and
    ``removed`` lists the maximal removed byte ranges.  Null texts count as empty.  Verbatim
    repeated rows are one document that occurs twice, so with ``keep_first`` both stay.
    """
    text_session(docs.sparkSession)
    docs = keyed(docs)
    spans = repeated_spans(docs, length, keep_first)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = utf8(batch.column("text"))
            rows = []
            for i, spans in enumerate(batch.column("spans").to_pylist()):
                own, removed = data[ends[i] : ends[i + 1]], merged(spans or [])
                keep = np.ones(len(own), bool)
                for span in removed:
                    keep[span["begin"] : span["end"]] = False
                kept = own[keep].tobytes()
                rows.append((len(own), len(own) - len(kept), len(removed), kept, removed))
            yield record_batch(schema, batch.column("doc_id"), *(zip(*rows) if rows else [[]] * 5))

    pair = pa.struct([("begin", pa.int64()), ("end", pa.int64())])
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]
        + [("kept", pa.binary()), ("removed", pa.list_(pair))]
    )
    columns = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, removed array<struct<begin long, end long>>"
    return docs.join(spans, "doc_key", "left").select("doc_id", "text", "spans").mapInArrow(cut, columns)


def merged(spans: list[dict]) -> list[dict]:
    """Joins overlapping and touching ranges."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: (s["begin"], s["end"])):
        if out and span["begin"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], span["end"])
        else:
            out.append(dict(span))
    return out


ANCHORS = "doc_id long, doc_key long, begin long, windows int, anchor long, region binary"
REGION_TEXT = "anchor long, regions long, doc_id long, doc_key long, begin long, windows int, bytes binary"
SPAN = "doc_key long, begin long, end long"
SPAN_SCHEMA = pa.schema([("doc_key", pa.int64()), ("begin", pa.int64()), ("end", pa.int64())])


def block_hashes(data: np.ndarray, width: int = ANCHOR_BYTES) -> np.ndarray:
    """A hash of every ``width`` bytes in a row; the width is a power of two from 8."""
    grams = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    size, hashes = 8, mix(grams.astype(np.uint64))
    while size < width:
        hashes = hashes[:-size] * np.uint64(BASE) + hashes[size:]
        size *= 2
    return mix(hashes)


def anchor_windows(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor: the first of the windows that share it, their number and the anchor's hash."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    begins, at, hashes, step = [], [], [], 1 << 17
    for low in range(0, len(data) - length + 1, step):
        part = block_hashes(data[low : low + step + length - 1])
        minima = window_minima(part, length - ANCHOR_BYTES + 1)
        first = np.concatenate(([0], np.flatnonzero(np.diff(minima)) + 1))
        if at and at[-1][-1] == minima[0] + low:
            first = first[1:]
        begins.append(first + low)
        at.append(minima[first] + low if len(first) else at[-1][-1:])
        hashes.append(part[minima[first]])
    begins = np.concatenate(begins)
    return begins, np.diff(begins, append=len(data) - length + 1), np.concatenate(hashes)


def _find_anchors(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = utf8(batch.column("text"))
            doc_ids, keys = batch.column("doc_id"), batch.column("doc_key")
            for a, b in slices(ends):
                found = [anchor_windows(data[s:e], length) for s, e in zip(ends[a:b], ends[a + 1 : b + 1])]
                rows = np.repeat(np.arange(a, b), [len(f[0]) for f in found])
                begins, windows, anchors = (np.concatenate([f[k] for f in found]) for k in range(3))
                low = ends[rows] + begins
                regions = [
                    xxhash.xxh3_128_digest(data[s:e])
                    for s, e in zip(low.tolist(), (low + windows + length - 1).tolist())
                ]
                yield record_batch(
                    schema, doc_ids.take(rows), keys.take(rows), begins, windows, anchors.view(np.int64), regions
                )

    schema = pa.schema(
        [("doc_id", pa.int64()), ("doc_key", pa.int64()), ("begin", pa.int64()), ("windows", pa.int32())]
        + [("anchor", pa.int64()), ("region", pa.binary())]
    )
    return find


def _cut_regions(docs: DataFrame, regions: DataFrame, length: int) -> DataFrame:
    """The bytes of each region, cut from its document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = utf8(batch.column("text"))
            for i, row in enumerate(batch.select(["doc_id", "doc_key", "wanted"]).to_pylist()):
                own = data[ends[i] : ends[i + 1]]
                wanted = [tuple(w.values()) for w in row["wanted"]]
                cuts = [own[begin : begin + windows + length - 1].tobytes() for _, _, begin, windows in wanted]
                anchor, count, begin, windows = zip(*wanted)
                same = [[row["doc_id"]] * len(cuts), [row["doc_key"]] * len(cuts)]
                yield record_batch(schema, anchor, count, *same, begin, windows, cuts)

    schema = pa.schema(
        [("anchor", pa.int64()), ("regions", pa.int64()), ("doc_id", pa.int64()), ("doc_key", pa.int64())]
        + [("begin", pa.int64()), ("windows", pa.int32()), ("bytes", pa.binary())]
    )
    # A list has at most one entry per byte of its document.
    wanted = regions.groupBy("doc_key").agg(
        F.collect_list(F.struct("anchor", "regions", "begin", "windows")).alias("wanted")
    )
    texts = docs.dropDuplicates(["doc_key"]).join(wanted, "doc_key").select("doc_id", "doc_key", "text", "wanted")
    return stored(texts.mapInArrow(cut, REGION_TEXT), "region-texts")


def suffix_order(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes at ``starts`` in the order of their first ``length`` bytes, ties by position.

    Returns the order and, for each suffix in it, whether it shares those bytes with the one before.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    ranks = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
    depth = 8
    ranks = np.unique(ranks, return_inverse=True)[1]
    while depth < length:
        step = min(depth, length - depth)
        later = np.zeros_like(ranks)
        later[:-step] = ranks[step:] + 1
        pairs = ranks * (len(data) + 1) + later
        depth += step
        if depth == length:
            pairs = pairs[starts]
        ranks = np.unique(pairs, return_inverse=True)[1]
    order = np.argsort(ranks, kind="stable")
    return order, np.concatenate(([False], ranks[order][1:] == ranks[order][:-1]))


def previous_factors(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether the ``length`` bytes at each of ``starts`` (ascending) occur at an earlier and at a later one.

    In suffix order with ties by position, a suffix's previous smaller position with a common
    prefix of ``length`` is its left neighbour and the next greater one its right neighbour, so
    the longest previous and next factors, capped at ``length``, are read off the neighbours.
    """
    order, tied = suffix_order(data, starts, length)
    earlier, later = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    earlier[order] = tied
    later[order] = np.append(tied[1:], False)
    return earlier, later


def _compare_suffixes(length: int, keep_first: bool):
    def block_spans(rows: list[tuple]) -> pa.RecordBatch:
        """Rows are whole anchor groups, in the order of doc_id and position within each."""
        data = np.frombuffer(b"".join(r[3] for r in rows), np.uint8)
        sizes, windows = np.array([len(r[3]) for r in rows]), np.array([r[2] for r in rows])
        firsts = np.repeat(np.cumsum(sizes) - sizes - (np.cumsum(windows) - windows), windows)
        starts = firsts + np.arange(windows.sum())
        earlier, later = previous_factors(data, starts, length)
        found = earlier if keep_first else earlier | later
        row = np.repeat(np.arange(len(rows)), windows)
        keys, begins = np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], np.int64)
        at = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows) + begins[row]
        return _span_batch(keys[row[found]], at[found], length)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, last = [], 0, None
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("anchor", "doc_key", "begin", "windows", "bytes"))
            for anchor, *row in zip(*columns):
                if size > BLOCK_BYTES and anchor != last:
                    yield block_spans(block)
                    block, size = [], 0
                block.append(tuple(row))
                size, last = size + len(row[3]), anchor
        if block:
            yield block_spans(block)

    return compare


def _span_batch(keys: np.ndarray, starts: np.ndarray, length: int) -> pa.RecordBatch:
    """Joins windows that follow one another in a document to one span."""
    if not len(keys):
        return record_batch(SPAN_SCHEMA, [], [], [])
    new = np.concatenate(([True], (np.diff(keys) != 0) | (np.diff(starts) != 1)))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(keys)) - 1
    return record_batch(SPAN_SCHEMA, keys[first], starts[first], starts[last] + length)


def _count_windows(texts: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Spans for anchors with too many surroundings for one task: every window is hashed and counted."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text, n = row["bytes"], row["windows"]
                digests = [xxhash.xxh3_128_digest(text[i : i + length]) for i in range(n)]
                same = [[row["doc_id"]] * n, [row["doc_key"]] * n]
                yield record_batch(schema, *same, np.arange(n) + row["begin"], digests)

    schema = pa.schema([("doc_id", pa.int64()), ("doc_key", pa.int64()), ("begin", pa.int64()), ("digest", pa.binary())])
    windows = texts.mapInArrow(hash_windows, "doc_id long, doc_key long, begin long, digest binary")
    place = F.struct("doc_id", "doc_key", "begin")
    again = windows.groupBy("digest").agg(F.count("*").alias("n"), F.min(place).alias("first")).filter("n > 1")
    found = windows.join(again, "digest")
    if keep_first:
        found = found.filter(F.struct("doc_key", "begin") != F.struct("first.doc_key", "first.begin"))
    return found.select("doc_key", "begin", (F.col("begin") + length).alias("end"))
