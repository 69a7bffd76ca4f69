"""Finds passages that documents share almost word for word.

Every run of shingles has a smallest hash, and all runs around one shingle with that same
minimum form one compact window.  The windows of a text are the nodes of the Cartesian tree
over its hashes.  Two passages that share most shingles fall in windows with equal minima for
most hash functions, so windows are grouped by minimum, windows of two documents that overlap
under enough functions are joined, and the passages in them are compared shingle by shingle.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashloom.llm.hashing import BASE, SHINGLE_WORDS, mix, shingles, window_minima, words
from cashloom.llm.tables import keyed, record_batch, slices, stored, text_session, utf8

MIN_WORDS = 50
SIMILARITY = 0.8
HASHES = 4
AGREEING = 2

WINDOWS = "doc_id long, doc_key long, value long, function int, at int, low int, high int"


def compact_windows(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(centre, low, high) of every widest run, at least ``width`` long, whose smallest hash is at its centre.

    Only the minima of some run of ``width`` hashes can be centres, and so can only they bound
    each other's runs, so the tree is built over those few positions.
    """
    centres = np.unique(window_minima(hashes, width))
    values = (hashes[centres] >> np.uint64(32)).tolist()
    low, high = np.zeros(len(centres), np.int64), np.full(len(centres), len(hashes) - 1)
    places, path = centres.tolist(), []
    for k, value in enumerate(values):
        while path and values[path[-1]] > value:
            high[path.pop()] = places[k] - 1
        if path:
            low[k] = places[path[-1]] + 1
        path.append(k)
    return centres, low, high


def shared_passages(docs: DataFrame, min_words: int = MIN_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Passages of at least ``min_words`` words that also stand, almost alike, in an earlier document.

    Returns doc_id, begin_word, end_word (exclusive), other_id, other_begin, other_end and their
    similarity: the share of five-word shingles that both have.  Each window first meets the first
    document, by id, that shares its minimum, so a passage in many documents gives one row for
    each of them rather than one for each pair.  Windows whose minimum lies in no passage found so
    then meet all earlier documents.  Null and short texts have no passages; documents without an
    id, and repeated rows, count as one document each.
    """
    text_session(docs.sparkSession)
    docs = keyed(docs).filter("doc_id is not null")
    width = min_words - SHINGLE_WORDS + 1
    windows = stored(docs.mapInArrow(_windows(width), WINDOWS), "windows")
    first = F.min(F.struct("doc_id", "doc_key", "low", "high")).alias("first")
    # Stored on its own, so that the join below can split a minimum that many texts share.
    groups = windows.groupBy("value").agg(F.count("*").alias("n"), first).filter("n > 1")
    groups = stored(groups, "shared-minima")
    met = windows.join(groups, "value").filter("doc_key != first.doc_key")
    overlaps = met.groupBy("doc_key", "doc_id", F.col("first.doc_key").alias("other_key"), F.col("first.doc_id").alias("other_id")).agg(
        F.collect_list(F.struct("function", "low", "high", F.col("first.low").alias("low2"), F.col("first.high").alias("high2"))).alias("met")
    )
    pairs = stored(overlaps.mapInArrow(_join_intervals(width), PAIR), "passage-pairs")
    found = stored(_similar(docs, pairs, width, similarity), "first-passages")

    pairs = stored(_open_pairs(windows, groups, found, width), "open-pairs")
    passage = ["doc_key", "doc_id", "begin_word", "end_word"]
    match = F.min(F.struct("other_id", "other_begin", "other_end", "similarity")).alias("match")
    more = _similar(docs, pairs, width, similarity).groupBy(*passage).agg(match).select(*passage, "match.*")
    return found.union(more.select(found.columns)).drop("doc_key").distinct()


def _similar(docs: DataFrame, pairs: DataFrame, width: int, similarity: float) -> DataFrame:
    """The similar passages in pairs of regions."""
    asked = pairs.select("doc_key", "low", "high").union(pairs.select("other_key", "low2", "high2")).distinct()
    asked = asked.groupBy("doc_key").agg(F.collect_list(F.struct("low", "high")).alias("asked"))
    texts = docs.dropDuplicates(["doc_key"]).join(asked, "doc_key").select("doc_key", "text", "asked")
    parts = stored(texts.mapInArrow(_cut_shingles, PART), "passages")
    other = parts.toDF("other_key", "low2", "high2", "other_part")
    both = pairs.join(parts, ["doc_key", "low", "high"]).join(other, ["other_key", "low2", "high2"])
    both = both.select("doc_key", "doc_id", "other_id", "low", "low2", "part", "other_part")
    return both.mapInArrow(_compare(width, similarity), RESULT)


def _open_pairs(windows: DataFrame, groups: DataFrame, found: DataFrame, width: int) -> DataFrame:
    """Regions of documents with an unmatched window, each with those of every earlier document like it.

    A passage that two documents share has the same minima in both under most functions, so they
    meet by the minima of two functions at once.  Regions inside a wider one with the same minima
    would only give parts of the same pairs, so a text that repeats a phrase brings few of them.
    """
    shared = windows.join(groups.select("value", "n", F.col("first.doc_key").alias("first_key")), "value")
    places = found.groupBy("doc_key").agg(F.collect_set(F.struct("begin_word", "end_word")).alias("places"))
    inside = F.exists("places", lambda p: (p.begin_word <= F.col("at")) & (F.col("at") <= p.end_word - SHINGLE_WORDS))
    unmatched = (F.col("n") > 2) & (F.col("doc_key") != F.col("first_key")) & ~F.coalesce(inside, F.lit(False))
    shared = shared.join(places, "doc_key", "left").withColumn("unmatched", unmatched).drop("places", "n", "first_key")
    shared = stored(shared, "shared-windows")
    wanted = stored(shared.filter("unmatched").select("value").distinct(), "unmatched-minima")
    marked = shared.join(wanted.withColumn("wanted", F.lit(True)), "value", "left")
    own = marked.groupBy("doc_key", "doc_id").agg(
        F.max("wanted").alias("any"),
        F.collect_set(
            F.struct("value", "function", "at", "low", "high", "unmatched", F.coalesce("wanted", F.lit(False)).alias("wanted"))
        ).alias("own"),
    )
    own = own.filter("any").select("doc_key", "doc_id", "own")
    twos = stored(own.mapInArrow(_two_minima(width), TWO), "two-minima")
    # Only keys that an unmatched window can share with an earlier document.
    earliest = F.min(F.struct("doc_id", "doc_key"))
    last = F.max(F.when(F.col("unmatched"), F.struct("doc_id", "doc_key")))
    keys = stored(twos.groupBy("key").agg(earliest.alias("a"), last.alias("b")).filter("a < b").select("key"), "two-minima-keys")
    twos = stored(twos.join(keys, "key", "left_semi"), "open-two-minima")
    other = twos.filter("outer").select("key", *(F.col(a).alias(b) for a, b in OTHER.items()))
    earlier = F.struct("other_id", "other_key") < F.struct("doc_id", "doc_key")
    met = twos.filter("unmatched").join(other, "key").filter(earlier)
    regions = F.collect_set(F.struct("low", "high", "low2", "high2")).alias("met")
    met = met.groupBy("doc_key", "doc_id", "other_key", "other_id").agg(regions)
    return met.mapInArrow(_widest_regions, PAIR)


TWO = "doc_key long, doc_id long, key long, low int, high int, unmatched boolean, outer boolean"
OTHER = {"doc_key": "other_key", "doc_id": "other_id", "low": "low2", "high": "high2"}
PAIR = "doc_key long, doc_id long, other_key long, other_id long, low int, high int, low2 int, high2 int"
PART = "doc_key long, low int, high int, part binary"
RESULT = (
    "doc_key long, doc_id long, begin_word int, end_word int, other_id long, other_begin int, other_end int, similarity double"
)


def _windows(width: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = utf8(batch.column("text"))
            for a, b in slices(ends):
                rows, found = [], []
                for i in range(a, b):
                    own = shingles(words(data[ends[i] : ends[i + 1]])[2])
                    if len(own) < width:
                        continue
                    for k in range(HASHES):
                        hashes = mix(own + np.uint64(k + 1))
                        centres, low, high = compact_windows(hashes, width)
                        found.append((hashes[centres].view(np.int64), np.full(len(low), k), centres, low, high))
                        rows.append(np.full(len(low), i))
                if rows:
                    rows = np.concatenate(rows)
                    columns = (np.concatenate(x) for x in zip(*found))
                    yield record_batch(
                        schema, batch.column("doc_id").take(pa.array(rows)), batch.column("doc_key").take(pa.array(rows)), *columns
                    )

    schema = pa.schema(
        [("doc_id", pa.int64()), ("doc_key", pa.int64()), ("value", pa.int64()), ("function", pa.int32())]
        + [("at", pa.int32()), ("low", pa.int32()), ("high", pa.int32())]
    )
    return find


def widest(windows: Iterable[tuple]) -> list[tuple]:
    """The (low, high, low2, high2) that lie in no other one in both texts, widest first."""
    out: list[tuple] = []
    for w in sorted(windows, key=lambda w: w[0] - w[1]):
        if not any(o[0] <= w[0] and w[1] <= o[1] and o[2] <= w[2] and w[3] <= o[3] for o in out):
            out.append(w)
    return out


def interval_join(met: dict[int, set[tuple]], width: int) -> list[tuple]:
    """Widest regions in which windows of ``AGREEING`` hash functions overlap in both texts.

    ``met`` has each function's windows (low, high, low2, high2).  A window inside another one of
    its function adds no region, so only the widest are joined.
    """
    regions, by_function = set(), [widest(found) for found in met.values()]
    for functions in combinations(by_function, AGREEING):
        joined = functions[0]
        for other in functions[1:]:
            joined = [
                both
                for a in joined
                for b in other
                if (both := (max(a[0], b[0]), min(a[1], b[1]), max(a[2], b[2]), min(a[3], b[3])))
                and both[1] - both[0] + 1 >= width
                and both[3] - both[2] + 1 >= width
            ]
        regions.update(joined)
    return widest(regions)


def _join_intervals(width: int):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, met = [], batch.column("met")
            fields = [x.to_pylist() for x in met.flatten().flatten()]
            windows, first = list(zip(fields[0], zip(*fields[1:]))), met.offsets[0].as_py()
            pairs = zip(*(batch.column(c).to_pylist() for c in ("doc_key", "doc_id", "other_key", "other_id")))
            for pair, low, high in zip(pairs, met.offsets[:-1].to_pylist(), met.offsets[1:].to_pylist()):
                by_function: dict[int, set[tuple]] = {}
                for function, window in windows[low - first : high - first]:
                    by_function.setdefault(function, set()).add(window)
                if len(by_function) >= AGREEING:
                    rows += [(*pair, *region) for region in interval_join(by_function, width)]
            yield record_batch(schema, *(zip(*rows) if rows else [[]] * 8))

    keys = [(n, pa.int64()) for n in ("doc_key", "doc_id", "other_key", "other_id")]
    schema = pa.schema(keys + [(n, pa.int32()) for n in ("low", "high", "low2", "high2")])
    return join


def outermost(keys: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which of the regions (low, high) lie in no other one with the same key; of equal ones the first."""
    order = np.lexsort((-high, low, keys))
    group = np.cumsum(np.diff(keys[order], prepend=keys[order][:1]) != 0)
    # Ends of later groups exceed all of earlier ones, so one running maximum serves every group.
    ends = high[order] + group * (int(high.max(initial=0)) + 1)
    out = np.zeros(len(keys), bool)
    out[order] = ends > np.concatenate(([-1], np.maximum.accumulate(ends)[:-1]))[: len(ends)]
    return out


def _two_minima(width: int):
    """Keys of the regions over which two windows of different functions both have their minima.

    Of a document's regions with the same key, only the ``outer`` ones are given, and of those with
    an unmatched window the ones that lie in no other of that kind.
    """

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, own in enumerate(batch.column("own")):
                fields = own.values.flatten()
                value, function, at, low, high, unmatched, wanted = (x.to_numpy(zero_copy_only=False) for x in fields)
                order, found = np.argsort(at, kind="stable"), []
                # Each window with a wanted minimum looks for partners whose minimum it holds.
                for k in np.flatnonzero(wanted):
                    near = order[np.searchsorted(at, low[k], sorter=order) : np.searchsorted(at, high[k], "right", sorter=order)]
                    near = near[(function[near] != function[k]) & (low[near] <= at[k]) & (at[k] <= high[near])]
                    near = near[np.minimum(high[near], high[k]) - np.maximum(low[near], low[k]) + 1 >= width]
                    found.append((np.full(len(near), k), near))
                a, b = (np.concatenate(x) for x in zip(*found))
                a, b = np.where(function[a] < function[b], a, b), np.where(function[a] < function[b], b, a)
                a, b = np.divmod(np.unique(a * len(at) + b), len(at))
                key = mix(value[a].view(np.uint64) * np.uint64(BASE) + value[b].view(np.uint64)).view(np.int64)
                begin, end = np.maximum(low[a], low[b]).astype(np.int64), np.minimum(high[a], high[b]).astype(np.int64)
                outer, asking = outermost(key, begin, end), np.flatnonzero(unmatched[a] | unmatched[b])
                asking = asking[outermost(key[asking], begin[asking], end[asking])]
                unmatched = np.isin(np.arange(len(key)), asking)
                kept = np.flatnonzero(outer | unmatched)
                ids = (np.full(len(kept), batch.column(c)[i].as_py()) for c in ("doc_key", "doc_id"))
                yield record_batch(schema, *ids, *(x[kept] for x in (key, begin, end, unmatched, outer)))

    schema = pa.schema(
        [("doc_key", pa.int64()), ("doc_id", pa.int64()), ("key", pa.int64())]
        + [("low", pa.int32()), ("high", pa.int32()), ("unmatched", pa.bool_()), ("outer", pa.bool_())]
    )
    return pair


def _widest_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys = ("doc_key", "doc_id", "other_key", "other_id")
    schema = pa.schema([(n, pa.int64()) for n in keys] + [(n, pa.int32()) for n in ("low", "high", "low2", "high2")])
    for batch in batches:
        pairs = zip(*(batch.column(c).to_pylist() for c in keys))
        rows = [
            (*pair, *region)
            for pair, met in zip(pairs, batch.column("met").to_pylist())
            for region in widest(tuple(x.values()) for x in met)
        ]
        yield record_batch(schema, *(zip(*rows) if rows else [[]] * 8))


def _cut_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_key", pa.int64()), ("low", pa.int32()), ("high", pa.int32()), ("part", pa.binary())])
    for batch in batches:
        data, ends = utf8(batch.column("text"))
        for i, asked in enumerate(batch.column("asked").to_pylist()):
            own = shingles(words(data[ends[i] : ends[i + 1]])[2])
            low, high = [x["low"] for x in asked], [x["high"] for x in asked]
            parts = [own[a : b + 1].tobytes() for a, b in zip(low, high)]
            yield record_batch(schema, [batch.column("doc_key")[i].as_py()] * len(low), low, high, parts)


def chain(part: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the longest series of common shingles that stand in the same order in both texts."""
    distinct, first = np.unique(other, return_index=True)
    found = np.minimum(np.searchsorted(distinct, part), len(distinct) - 1)
    at = np.flatnonzero(distinct[found] == part)
    at2 = first[found[at]]
    ends, last, before = [], [], []
    for k, place in enumerate(at2.tolist()):
        length = bisect_left(ends, place)
        before.append(last[length - 1] if length else -1)
        ends[length : length + 1], last[length : length + 1] = [place], [k]
    kept, k = [], last[-1] if last else -1
    while k >= 0:
        kept.append(k)
        k = before[k]
    return at[kept[::-1]], at2[kept[::-1]]


def longest_stretches(at: np.ndarray, at2: np.ndarray, similarity: float) -> Iterator[tuple[int, int, int, int]]:
    """Every (begin, end, begin2, end2) of a chain that reaches ``similarity`` and lies in no longer one.

    With c common shingles among n and m, c / (n + m - c) >= s means (1 + s) * c - s * (n + m) >= 0.
    That sum is the difference of two running sums, so where a stretch has its misses does not matter.
    """
    sums = (1 + similarity) * np.arange(len(at)) - similarity * (at + at2)
    highest_after = np.maximum.accumulate(sums[::-1])[::-1]
    last = np.searchsorted(-highest_after, 1 - similarity - sums + 1e-6, side="right") - 1
    for k in np.flatnonzero(np.diff(np.maximum.accumulate(last), prepend=-1)).tolist():
        yield int(at[k]), int(at[last[k]]) + 1, int(at2[k]), int(at2[last[k]]) + 1


def jaccard(own: np.ndarray, theirs: np.ndarray) -> float:
    common = len(np.intersect1d(own, theirs))
    return common / (len(np.unique(own)) + len(np.unique(theirs)) - common)


def compare_passages(part: np.ndarray, other: np.ndarray, width: int, similarity: float) -> list[tuple]:
    """(begin, end, begin2, end2, similarity) of the similar passages in two runs of shingles.

    Runs that are not similar as a whole are searched for stretches that are, then cut at their
    widest gap and the parts compared, which also finds passages that changed places.  Of passages
    that overlap in ``part``, the longest come first and others only if they add to them.
    """
    found, left = [], [(0, len(part), 0, len(other))]
    while left:
        begin, end, begin2, end2 = left.pop()
        own, theirs = part[begin:end], other[begin2:end2]
        hits, hits2 = np.flatnonzero(np.isin(own, theirs)), np.flatnonzero(np.isin(theirs, own))
        if min(len(hits), len(hits2)) < similarity * width:
            continue
        whole = (begin + int(hits[0]), begin + int(hits[-1]) + 1, begin2 + int(hits2[0]), begin2 + int(hits2[-1]) + 1)
        if min(whole[1] - whole[0], whole[3] - whole[2]) < width:
            continue
        score = jaccard(part[whole[0] : whole[1]], other[whole[2] : whole[3]])
        if score >= similarity:
            found.append((*whole, score))
            continue
        for a, b, c, d in longest_stretches(*chain(own, theirs), similarity):
            if min(b - a, d - c) >= width and (score := jaccard(own[a:b], theirs[c:d])) >= similarity:
                found.append((begin + a, begin + b, begin2 + c, begin2 + d, score))
        gaps, gaps2 = np.diff(hits), np.diff(hits2)
        if gaps.max() >= gaps2.max():
            k = int(gaps.argmax())
            left += [(begin, begin + int(hits[k]) + 1, begin2, end2), (begin + int(hits[k + 1]), end, begin2, end2)]
        else:
            k = int(gaps2.argmax())
            left += [(begin, end, begin2, begin2 + int(hits2[k]) + 1), (begin, end, begin2 + int(hits2[k + 1]), end2)]
    return adding(found, len(part))


def adding(found: list[tuple], size: int) -> list[tuple]:
    """The passages, longest first, that cover a place which those before them do not."""
    covered, out = np.zeros(size, bool), []
    for row in sorted(found, key=lambda row: (row[0] - row[1], row)):
        if not covered[row[0] : row[1]].all():
            covered[row[0] : row[1]] = True
            out.append(row)
    return out


def common_places(parts: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """For each pair of parts, how many places of the first hold a shingle of the second."""
    rows, other_rows = (np.repeat(np.arange(len(x)), [len(p) for p in x]) for x in (parts, others))
    # Marked with its pair, a shingle only meets those of its own pair, so one search serves all pairs.
    own, theirs = (np.concatenate(x) ^ mix(r.astype(np.uint64) + np.uint64(1)) for x, r in ((parts, rows), (others, other_rows)))
    return np.bincount(rows[np.isin(own, theirs)], minlength=len(parts))


def _compare(width: int, similarity: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        more = SHINGLE_WORDS - 1
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, columns = [], [c.to_pylist() for c in batch.columns]
            parts, others = ([np.frombuffer(x, np.uint64) for x in column] for column in columns[5:])
            # Most pairs share a phrase only; they are told apart for the whole batch at once.
            for i in np.flatnonzero(common_places(parts, others) >= similarity * width).tolist():
                doc_key, doc_id, other_id, low, low2 = (column[i] for column in columns[:5])
                part, other = parts[i], others[i]
                for a, b, c, d, score in compare_passages(part, other, width, similarity):
                    rows.append((doc_key, doc_id, low + a, low + b + more, other_id, low2 + c, low2 + d + more, score))
            yield record_batch(schema, *(zip(*rows) if rows else [[]] * 8))

    schema = pa.schema(
        [("doc_key", pa.int64()), ("doc_id", pa.int64()), ("begin_word", pa.int32()), ("end_word", pa.int32()), ("other_id", pa.int64())]
        + [("other_begin", pa.int32()), ("other_end", pa.int32()), ("similarity", pa.float64())]
    )
    return compare
