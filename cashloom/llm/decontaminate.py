"""Finds benchmark items that stand, exactly or with small edits, in documents.

Windows of an item's size are placed wherever a document shares a short run of characters
with the item.  A random walk embeds window and item so that few edits change few places of
the embedding; a window whose embedding agrees with the item's in all places of any of
several random samples is then aligned with the item to get its exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashloom.llm.hashing import BASE, BLANK, LOWER, mix
from cashloom.llm.tables import record_batch, slices, text_session, utf8

SIMILARITY = 0.8
# Characters in a run that a window must share with its item.
SEED = 12
# Each walk takes WALK steps per character; a sample compares SAMPLED places of one walk.
WALK = 2
WALKS = 3
SAMPLES = 100
SAMPLED = 5
# Items searched in one pass over the documents.
ITEMS_PER_PASS = 5_000
PLAIN = np.where(BLANK, ord(" "), LOWER).astype(np.uint8)
# Choices drawn for a walk; a longer one takes them again from the start.
STEPS_KEPT = 4096
# Bytes of embeddings held at once.
EMBEDDED_BYTES = 1 << 26


def seed_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of every ``SEED`` bytes in a row."""
    if len(data) < SEED:
        return np.zeros(0, np.uint64)
    grams = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,)).astype(np.uint64)
    return mix(grams[: len(data) - SEED + 1] * np.uint64(BASE) + grams[SEED - 8 :])


def walk_choices() -> np.ndarray:
    """For each walk, step and byte: whether the walk moves on to the next byte."""
    return np.random.default_rng(11).integers(0, 2, (WALKS, STEPS_KEPT, 256), np.uint8)


def embed(
    data: np.ndarray, starts: np.ndarray, lows: np.ndarray, ends: np.ndarray, choices: np.ndarray, steps: int
) -> np.ndarray:
    """The bytes that a walk reads at each step, one row per step; before ``lows`` and from ``ends`` on it reads 0."""
    at, out = starts.copy(), np.empty((steps, len(starts)), np.uint8)
    for step in range(steps):
        read = np.where((at >= lows) & (at < ends), data[np.clip(at, 0, len(data) - 1)], 0).astype(np.uint8)
        out[step] = read
        at += choices[step % STEPS_KEPT][read]
    return out


def edit_distance(item: bytes, text: bytes) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into any part of ``text``, and where that part ends.

    One bit per character of the item holds a column of the alignment table.
    """
    size, masks = len(item), {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, last = (1 << size) - 1, 1 << (size - 1)
    up, down, score, best = full, 0, size, (size, 0)
    for i, c in enumerate(text):
        equal = masks.get(c, 0)
        zero = (((equal & up) + up) ^ up) | equal | down
        right, left = down | ~(zero | up) & full, up & zero
        score += bool(right & last) - bool(left & last)
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(zero | right) & full, right & zero
        best = min(best, (score, i + 1))
    return best


class ItemIndex:
    """Seeds, embeddings and texts of the benchmark items of one pass."""

    def __init__(self, items: list[tuple[int, str]], similarity: float):
        self.ids = [i for i, _ in items]
        texts = [PLAIN[np.frombuffer(t.encode(), np.uint8)] for _, t in items]
        self.texts = [t.tobytes() for t in texts]
        self.sizes = np.array([len(t) for t in texts])
        # In whole thousandths, since (1 - 0.8) * 50 is a little less than 10.
        self.edits = [round((1 - similarity) * 1000) * len(t) // 1000 for t in texts]
        seeds = [seed_hashes(t) for t in texts]
        owner, offset = np.repeat(np.arange(len(texts)), [len(s) for s in seeds]), [np.arange(len(s)) for s in seeds]
        order = np.argsort(flat := np.concatenate(seeds), kind="stable")
        self.seeds, self.first, self.count = np.unique(flat[order], return_index=True, return_counts=True)
        self.owner, self.offset = owner[order], np.concatenate(offset)[order]
        self.known = np.zeros(1 << 22, bool)
        self.known[self.seeds >> np.uint64(42)] = True

        self.steps = WALK * int(self.sizes.max())
        ends = np.cumsum(self.sizes)
        self.choices, data = walk_choices(), np.concatenate(texts)
        self.walks = [embed(data, ends - self.sizes, ends - self.sizes, ends, c, self.steps) for c in self.choices]
        self.samples = np.random.default_rng(13).random((WALKS, SAMPLES, SAMPLED))

    def windows(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(item, row, start) of each place where an item would lie if it shared a seed with that row's text."""
        hashes = seed_hashes(data)
        at = np.flatnonzero(self.known[hashes >> np.uint64(42)])
        seed = np.minimum(np.searchsorted(self.seeds, hashes[at]), len(self.seeds) - 1)
        real = self.seeds[seed] == hashes[at]
        at, seed = at[real], seed[real]
        row = np.searchsorted(bounds, at, side="right") - 1
        real = at + SEED <= bounds[row + 1]
        at, seed, row = at[real], seed[real], row[real]
        times = self.count[seed]
        entry = np.repeat(self.first[seed] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item, start = self.owner[entry], np.repeat(at, times) - self.offset[entry]
        # Starts before the text are negative, hence the margin.
        margin = int(self.sizes.max())
        span = len(data) + margin
        distinct = np.unique((item * len(bounds) + np.repeat(row, times)) * span + start + margin)
        owner, start = np.divmod(distinct, span)
        return *np.divmod(owner, len(bounds)), start - margin

    def alike(self, data: np.ndarray, item: np.ndarray, start: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether any sample of places agrees between a window's and its item's embedding.

        ``low`` and ``high`` bound the text that each window lies in.
        """
        found = np.zeros(len(item), bool)
        high = np.minimum(start + self.sizes[item], high)
        for choices, walk, samples in zip(self.choices, self.walks, self.samples):
            open_rows = np.flatnonzero(~found)
            own = embed(data, start[open_rows], low[open_rows], high[open_rows], choices, self.steps)
            same = own == walk[:, item[open_rows]]
            reach = WALK * self.sizes[item[open_rows]]
            for places in samples:
                rows = (places[:, None] * reach).astype(np.int64)
                found[open_rows] |= same[rows, np.arange(len(open_rows))].all(axis=0)
        return found

    def search(self, data: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """(item row, text row, begin, end, edits) of each item found in texts of plain bytes.

        The texts lie one after another between ``bounds``; each is searched as if it stood alone.
        """
        item, row, start = self.windows(data, bounds)
        if not len(item):
            return []
        block = max(1, EMBEDDED_BYTES // self.steps)
        parts = (slice(k, k + block) for k in range(0, len(item), block))
        keep = [self.alike(data, item[p], start[p], bounds[row[p]], bounds[row[p] + 1]) for p in parts]
        keep = np.concatenate(keep)
        out, text, done = [], data.tobytes(), {}
        for k, row, at in zip(item[keep].tolist(), row[keep].tolist(), start[keep].tolist()):
            if at < done.get((k, row), at):
                continue
            slack, size = self.edits[k], len(self.texts[k])
            low = max(int(bounds[row]), at - slack)
            part = text[low : min(int(bounds[row + 1]), at + size + slack)]
            exact = part.find(self.texts[k])
            if exact >= 0:
                edits, begin, end = 0, low + exact, low + exact + size
            else:
                edits, end = edit_distance(self.texts[k], part)
                if edits > slack:
                    continue
                begin = low + end - edit_distance(self.texts[k][::-1], part[:end][::-1])[1]
                end += low
            out.append((k, row, begin, end, edits))
            done[k, row] = end
        return out


def item_indexes(items: list[tuple[int, str]], similarity: float) -> list[ItemIndex]:
    """One index for all items of usual size and one for each doubling beyond, as walks are as long as the longest item."""
    by_size: dict[int, list] = {}
    for item in items:
        by_size.setdefault((WALK * len(item[1].encode()) // STEPS_KEPT).bit_length(), []).append(item)
    return [ItemIndex(own, similarity) for own in by_size.values()]


FOUND = "doc_id long, item_id long, begin_byte long, end_byte long, edits int"


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Every place where a benchmark item stands in a document: (doc_id, item_id, begin_byte, end_byte, edits).

    An item is found if at most ``1 - similarity`` of its bytes must be edited; letter case
    A-Z and the kind of white space do not matter.  Items shorter than ``SEED`` bytes and null or
    empty texts match nothing.  Null ids and repeated rows, in either table, are reported as they
    come.  Each pass over the documents searches a bounded number of items.
    """
    text_session(docs.sparkSession)
    items = benchmark.select("item_id", "text").filter(F.octet_length("text") >= SEED)
    passes = -(-items.count() // ITEMS_PER_PASS) or 1
    found = None
    for k in range(passes):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        leaks = _search(docs, [tuple(r) for r in own.collect()], similarity)
        found = leaks if found is None else found.union(leaks)
    return found


def _search(docs: DataFrame, items: list[tuple[int, str]], similarity: float) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = item_indexes(items, similarity)
        for batch in batches:
            data, ends = utf8(batch.column("text"))
            doc_ids, rows = batch.column("doc_id").to_pylist(), []
            for a, b in slices(ends) if indexes else ():
                plain = PLAIN[data[ends[a] : ends[b]]]
                bounds = ends[a : b + 1] - ends[a]
                for index in indexes:
                    for k, row, begin, end, edits in index.search(plain, bounds):
                        low = int(bounds[row])
                        rows.append((doc_ids[a + row], index.ids[k], begin - low, end - low, edits))
            yield record_batch(schema, *(zip(*rows) if rows else [[]] * 5))

    schema = pa.schema(
        [(n, pa.int64()) for n in ("doc_id", "item_id", "begin_byte", "end_byte")] + [("edits", pa.int32())]
    )
    return docs.select("doc_id", "text").mapInArrow(search, FOUND)


def without_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows with a null doc_id stay."""
    leaks = benchmark_leaks(docs, benchmark, similarity).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)
