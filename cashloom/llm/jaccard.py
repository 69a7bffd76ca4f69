"""Finds groups of documents that share most of their five-word shingles.

Two texts can only be similar if they share one of the shingles in a prefix of their sets,
taken in a common order with frequent shingles last.  Documents that meet in a prefix are
compared by a search for sets with at least the required overlap.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashloom.llm.components import components
from cashloom.llm.hashing import SHINGLE_WORDS, shingles, words
from cashloom.llm.tables import keyed, record_batch, row_key, slices, stored, text_session, utf8

SIMILARITY = 80
# A prefix shingle with more than this share of all prefix entries moves to the end of the
# order.  Shingles outside the prefixes are held to the same count, so about 5 / HOT_SHARE shingles
# can reach it, which bounds the list sent to the tasks.
HOT_SHARE = 1e-5
LEAST_HOT = 100
# Sets that one search looks through; more candidates of a document are dealt to further searches.
SEARCH_SETS = 64
LONG_LIST_FACTOR = 0.0085


def shingle_set(data: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct shingle hashes of a text's bytes."""
    return np.unique(shingles(words(data)[2], width))


def least_overlap(size: int, other: int, percent: int) -> int:
    """Smallest intersection for which 100 * intersection >= percent * union."""
    return -(-percent * (size + other) // (100 + percent))


def prefix(shingle_hashes: np.ndarray, hot: np.ndarray, percent: int) -> np.ndarray:
    """The shingles of which a similar set holds at least one, frequent ones last."""
    size = len(shingle_hashes)
    if not size:
        return shingle_hashes
    count = size - -(-percent * size // 100) + 1
    if len(hot):
        late = np.isin(shingle_hashes, hot)
        shingle_hashes = np.concatenate([shingle_hashes[~late], shingle_hashes[late]])
    return shingle_hashes[:count]


SKETCH = "doc_id long, doc_key long, n_shingles long, class binary, keys array<long>"


def _sketch(hot: np.ndarray, percent: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = utf8(batch.column("text"))
            sets = [shingle_set(data[s:e]) for s, e in zip(ends[:-1], ends[1:])]
            keys = [prefix(x, hot, percent) for x in sets]
            offsets = np.concatenate(([0], np.cumsum([len(k) for k in keys]))).astype(np.int32)
            flat = np.concatenate([*keys, np.zeros(0, np.uint64)]).astype(np.uint64).view(np.int64)
            yield record_batch(
                schema,
                batch.column("doc_id"),
                batch.column("doc_key"),
                [len(x) for x in sets],
                [xxhash.xxh3_128_digest(x.tobytes()) for x in sets],
                pa.ListArray.from_arrays(offsets, pa.array(flat)),
            )

    schema = pa.schema(
        [("doc_id", pa.int64()), ("doc_key", pa.int64()), ("n_shingles", pa.int64())]
        + [("class", pa.binary()), ("keys", pa.list_(pa.int64()))]
    )
    return sketch


def similar_groups(docs: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Two documents are linked when 100 * intersection >= ``percent`` * union of their shingle
    sets; component_id is the smallest doc_id reachable over links.  Words are lower-cased for
    A-Z and end at blanks; a text with fewer than five words is one shingle.  A text without
    words, or a null one, has none and stays alone, as does a row whose doc_id is null unless it
    is linked to others.  Repeated rows each get their own result row.
    """
    return _grouped(docs, percent).select("doc_id", "n_shingles", "component_id")


def _grouped(docs: DataFrame, percent: int) -> DataFrame:
    """The similar groups with each row's key and its component, which is null for texts without words."""
    text_session(docs.sparkSession)
    docs = keyed(docs)
    sketches = stored(docs.mapInArrow(_sketch(np.zeros(0, np.uint64), percent), SKETCH), "sketches")
    # One document, the node, stands for all with the same shingles.
    classes = stored(
        sketches.filter("n_shingles > 0")
        .groupBy("class")
        .agg(F.min("doc_id").alias("least_id"), F.min("doc_key").alias("node")),
        "classes",
    )
    keys = _prefix_keys(docs, sketches, classes, percent)
    members = components(_links(docs, keys, percent))

    labelled = classes.join(members, "node", "left").select(
        "class", "least_id", F.coalesce("component", "node").alias("component")
    )
    least = labelled.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = labelled.join(least, "component").select("class", "component", "component_id")
    alone = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    grouped = sketches.join(named, "class", "left")
    return grouped.select("doc_id", "doc_key", "n_shingles", "component", alone.alias("component_id"))


def _prefix_keys(docs: DataFrame, sketches: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """(key, node, n, at, draw) for prefix shingles that more than one node has.

    n is the size of the node's set, ``at`` the place of the shingle in its prefix, and ``draw`` how
    many nodes its shingles lead to: in a group of edited copies the text they derive from has most.
    """
    nodes = classes.select(F.col("node").alias("doc_key"))
    first = sketches.join(nodes, "doc_key", "left_semi").dropDuplicates(["doc_key"])
    first = stored(first.select(F.col("doc_key").alias("node"), F.col("n_shingles").alias("n"), "keys"), "prefixes")
    counts = stored(_shared(first), "prefix-counts")
    total = first.agg(F.sum(F.size("keys"))).first()[0] or 0
    many = F.col("nodes") > max(LEAST_HOT, HOT_SHARE * total)
    texts = docs.dropDuplicates(["doc_key"])

    def again(nodes: DataFrame, hot: np.ndarray, percent: int) -> DataFrame:
        chosen = texts.join(nodes.withColumnRenamed("node", "doc_key"), "doc_key", "left_semi")
        sketched = chosen.mapInArrow(_sketch(hot, percent), SKETCH)
        return sketched.select(F.col("doc_key").alias("node"), F.col("n_shingles").alias("n"), "keys")

    # Texts with a frequent prefix shingle are counted whole: what they share lies outside the prefix too.
    crowded = _having(first, counts.filter(many).select("key"), "crowded-nodes")
    hot = stored(_shared(again(crowded, np.zeros(0, np.uint64), 0)).filter(many).select("key"), "hot-keys")
    hot_keys = np.array([r.key for r in hot.collect()], np.int64)
    if len(hot_keys):
        changed = _having(first, hot, "late-hot-nodes")
        late = again(changed, hot_keys.view(np.uint64), percent)
        first = stored(first.join(changed, "node", "left_anti").union(late), "prefixes")
        counts = stored(_shared(first), "prefix-counts")
    keys = first.select(F.posexplode("keys").alias("at", "key"), "node", "n").join(counts, "key")
    drawn = keys.groupBy("node").agg(F.sum("nodes").alias("draw"))
    return stored(keys.join(drawn, "node").select("key", "node", "n", "at", "draw"), "shared-keys")


def _having(prefixes: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """The nodes that have one of ``keys``."""
    each = prefixes.select("node", F.explode("keys").alias("key"))
    return stored(each.join(keys, "key", "left_semi").select("node").distinct(), name)


def _shared(prefixes: DataFrame) -> DataFrame:
    counts = prefixes.select(F.explode("keys").alias("key")).groupBy("key").agg(F.count("*").alias("nodes"))
    return counts.filter("nodes > 1")


def _links(docs: DataFrame, keys: DataFrame, percent: int) -> DataFrame:
    """Links that connect all similar nodes.

    First the nodes of a key are compared with one of them only, the one with the greatest draw and
    then another, which joins large groups of near copies at a cost in proportion to their size.
    Then only nodes of a key that are not yet connected are compared with each other.
    """
    sizes = keys.select("node", "n").distinct()
    wanted = sizes.select(F.col("node").alias("doc_key"))
    texts = docs.join(wanted, "doc_key", "left_semi").dropDuplicates(["doc_key"])
    texts = stored(texts.select(F.col("doc_key").alias("node"), "text").join(sizes, "node"), "candidate-texts")
    sizes = texts.select("node", "n")

    enough = _enough_common(percent)
    found, open_keys, seen = None, keys.withColumn("component", F.col("node")), None
    for centre in (F.max_by("node", F.struct("draw", "node")), F.min("node")):
        groups = open_keys.groupBy("key").agg(
            centre.alias("a"), F.min("component").alias("low"), F.max("component").alias("high")
        )
        groups = stored(groups.filter("low != high").select("key", "a"), "open-groups")
        stars = open_keys.join(groups, "key").select("a", F.col("node").alias("b"), F.col("n").alias("m"))
        pairs = stars.filter("a != b").groupBy("a", "b", "m").agg(F.count("*").alias("common"))
        pairs = pairs.join(sizes.withColumnRenamed("node", "a"), "a").filter(enough).select("a", "b")
        pairs = stored(pairs if seen is None else pairs.join(seen, ["a", "b"], "left_anti"), "pairs")
        links = _search(texts, pairs, percent)
        seen = pairs if seen is None else seen.union(pairs)
        found = links if found is None else found.union(links)
        open_keys = keys.join(components(found), "node", "left").select(
            "key", "node", "n", "at", F.coalesce("component", "node").alias("component")
        )
        open_keys = stored(open_keys, "open-keys")

    mixed = open_keys.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = stored(mixed.filter("low != high").select("key"), "mixed-keys")
    rest = stored(open_keys.join(mixed, "key", "left_semi"), "rest-keys")
    other = rest.select("key", F.col("node").alias("b"), F.col("n").alias("m"), "at", F.col("component").alias("c"))
    other = other.withColumnRenamed("at", "place")
    # Similar sets share a shingle in even shorter prefixes, whose length depends on both sizes.
    overlap = _overlap(percent)
    near = (F.col("component") < F.col("c")) & (F.col("at") <= F.col("n") - overlap) & (F.col("place") <= F.col("m") - overlap)
    pairs = rest.join(other, rest["key"] == other["key"]).filter(near)
    pairs = stored(pairs.select(F.col("node").alias("a"), "b", "n", "m").distinct(), "near-pairs")
    own = rest.groupBy("node").agg(F.collect_set("key").alias("own"))
    pairs = pairs.join(own.select(F.col("node").alias("a"), "own"), "a")
    pairs = pairs.join(own.select(F.col("node").alias("b"), F.col("own").alias("others")), "b")
    common = F.size(F.array_intersect("own", "others"))
    pairs = pairs.withColumn("common", common).filter(enough).select("a", "b")
    seen = seen.union(seen.select("b", "a"))
    return found.union(_search(texts, pairs.join(seen, ["a", "b"], "left_anti"), percent))


def _overlap(percent: int) -> Column:
    """Smallest intersection of similar sets of ``n`` and ``m`` shingles."""
    return F.ceil(percent * (F.col("n") + F.col("m")) / (100 + percent))


def _enough_common(percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` shingles with ``common`` prefix shingles can be similar.

    The prefix that ends first in the common order lacks at most as many shingles of the other
    set as the required overlap allows.
    """
    least = _overlap(percent) - F.ceil(F.greatest("n", "m") * percent / 100) + 1
    close = F.least("n", "m") * 100 >= F.greatest("n", "m") * percent
    return close & (F.col("common") >= least)


def _search(texts: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar; each ``a`` searches its candidates ``b`` in blocks."""
    block = F.pmod(F.xxhash64("b"), F.greatest(F.lit(1), F.ceil(F.col("size") / SEARCH_SETS)))
    counts = pairs.groupBy("a").agg(F.count("*").alias("size"))
    dealt = stored(pairs.join(counts, "a").select("a", "b", block.alias("block")), "dealt-pairs")
    queries = dealt.select("a", "block").distinct().join(texts, F.col("a") == F.col("node"))
    candidates = dealt.join(texts, F.col("b") == F.col("node"))
    rows = queries.select("a", "block", F.lit(None).cast("long").alias("b"), "text").union(
        candidates.select("a", "block", "b", "text")
    )
    # A null b sorts first: the query's own text comes before its candidates.
    rows = rows.repartition("a", "block").sortWithinPartitions("a", "block", "b")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for (a, _), group in groupby(stream, key=lambda row: row[:2]):
            query = shingle_set(np.frombuffer(next(group)[3].encode(), np.uint8))
            for own in _blocks(group):
                sets = [shingle_set(np.frombuffer(row[3].encode(), np.uint8)) for row in own]
                hits = overlap_search(query, sets, percent)
                yield record_batch(schema, [a] * len(hits), [own[i][2] for i in hits])

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    return stored(rows.mapInArrow(search, "a long, b long"), "similar-pairs")


def _blocks(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    block = []
    for row in rows:
        block.append(row)
        if len(block) == 2 * SEARCH_SETS:
            yield block
            block = []
    if block:
        yield block


def overlap_search(query: np.ndarray, sets: list[np.ndarray], percent: int) -> list[int]:
    """Indexes of the ``sets`` similar to ``query``; all are sorted arrays of distinct shingles.

    An inverted list holds, for each shingle of the query, the sets that have it.  The longest
    lists are set aside, the short ones are merged through a heap to count each set's shingles,
    and the sets that can still reach their overlap are looked up in the long lists by binary
    search.
    """
    sizes = np.array([len(s) for s in sets])
    needed = np.array([least_overlap(len(query), int(n), percent) for n in sizes])
    owners, shingle_hashes = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    at = np.minimum(np.searchsorted(query, shingle_hashes), len(query) - 1)
    hit = query[at] == shingle_hashes
    entries = np.sort(at[hit] * len(sets) + owners[hit])
    lengths = np.bincount(entries // len(sets), minlength=len(query))
    ends = np.cumsum(lengths)

    threshold = int(needed.min())
    long_count = min(threshold - 1, ceil(threshold / (LONG_LIST_FACTOR * log2(len(sets) + 1) + 1)))
    by_length = np.argsort(-lengths, kind="stable")
    long_lists, short_lists = np.sort(by_length[:long_count]), by_length[long_count:]
    short = [(entries[ends[k] - lengths[k] : ends[k]] % len(sets)).tolist() for k in short_lists.tolist() if lengths[k]]
    counts = np.zeros(len(sets), np.int64)
    for owner, same in groupby(heapq.merge(*short)):
        counts[owner] = sum(1 for _ in same)
    left = np.flatnonzero(counts >= needed - long_count)
    if len(entries) and len(left):
        probes = long_lists[:, None] * len(sets) + left
        place = np.minimum(np.searchsorted(entries, probes), len(entries) - 1)
        counts[left] += (entries[place] == probes).sum(axis=0)
    return left[counts[left] >= needed[left]].tolist()


def one_of_each_group(docs: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of similar ones: that with the smallest doc_id.

    Of verbatim repeated rows one stays; rows with the same doc_id but unrelated texts all do, and
    so do rows with a null doc_id.
    """
    group = F.coalesce("component", "doc_key").alias("group")
    grouped = _grouped(docs, percent).filter("doc_id is not null")
    first = grouped.groupBy(group).agg(F.min(F.struct("doc_id", "doc_key")).alias("first"))
    first = first.select(F.col("first.doc_key").alias("_row_key")).distinct()
    kept = docs.filter("doc_id is not null").withColumn("_row_key", row_key())
    kept = kept.join(first, "_row_key", "left_semi").dropDuplicates(["_row_key"]).select(docs.columns)
    return kept.union(docs.filter("doc_id is null"))
