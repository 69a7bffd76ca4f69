"""Scores texts for toxicity with a recurrent network over all of their words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashloom.llm.recurrent import Network, WordTable, fit, joined, sigmoid, windows, word_table
from cashloom.llm.tables import record_batch, slices, text_session, utf8

THRESHOLD = 0.3
# Labelled texts of each kind to learn from, and the longest text taken, in bytes.
TOXIC_TEXTS = 1000
CLEAN_TEXTS = 2000
LEARNED_BYTES = 8_000
# Bytes of text that the driver cuts into words at once while it learns.
LEARNED_SLICE = 1 << 18
# Words with a vector of their own: those that most tell toxic from clean texts.
VOCABULARY = 1_000
UPDATES = 200
# Windows of each text that the network learns from: those with the most telling words.
TEXT_WINDOWS = 3


def held_out() -> Column:
    """Whether a document's label is kept for testing, by its doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


@dataclass
class ToxicityModel:
    """A network with the line that maps a text's highest window to the log-odds of the text."""

    network: Network
    slope: float = 1.0
    offset: float = 0.0

    def highest(self, table: WordTable) -> np.ndarray:
        """The highest window of each text."""
        steps, text = windows(table)
        logits = self.network.logits(self.network.inputs(table), steps)
        return np.maximum.reduceat(logits, np.searchsorted(text, np.arange(len(table.text_firsts) - 1)))

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self.highest(word_table(data, offsets)).astype(float) + self.offset)


def learned_labels(labels: DataFrame) -> DataFrame:
    """The valid labels outside the held-out quarter."""
    return labels.filter("toxic in (0, 1)").select("doc_id", "toxic").filter(~held_out())


def labelled_sample(docs: DataFrame, labels: DataFrame) -> list[tuple[str, int]]:
    """(text, toxic) of a bounded sample of labelled texts outside the held-out quarter.

    Ids are chosen first, so that only the texts of the sample leave their tasks.
    """
    short = docs.filter(F.octet_length("text") <= LEARNED_BYTES)
    labelled = short.select("doc_id").join(learned_labels(labels), "doc_id").distinct()
    chosen = [
        labelled.filter(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        for toxic, most in ((0, CLEAN_TEXTS), (1, TOXIC_TEXTS))
    ]
    # At most CLEAN_TEXTS + TOXIC_TEXTS ids.  Of repeated ids one text is taken.
    texts = short.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    rows = texts.groupBy("toxic", "doc_id").agg(F.min("text").alias("text")).collect()
    return [(r.text, r.toxic) for r in sorted(rows, key=lambda r: (r.toxic, r.doc_id))]


def train(sample: list[tuple[str, int]]) -> ToxicityModel:
    """Fits the network to labelled texts; without examples of both labels, scores are the share of toxic ones."""
    labels = np.array([toxic for _, toxic in sample], np.float32)
    if len(set(labels.tolist())) < 2:
        share = float(np.clip(labels.mean() if len(labels) else 0, 1e-3, 1 - 1e-3))
        return ToxicityModel(Network(np.zeros(0, np.uint64)), 0.0, float(np.log(share / (1 - share))))
    data, ends = utf8(pa.array([text for text, _ in sample]))
    table = joined([word_table(data, ends[a : b + 1]) for a, b in slices(ends, LEARNED_SLICE)])
    owner = np.repeat(np.arange(len(labels)), np.diff(table.text_firsts))
    pairs = np.unique(owner * len(table.hashes) + table.words)
    word, toxic = pairs % len(table.hashes), labels[pairs // len(table.hashes)]
    in_toxic = np.bincount(word, toxic, len(table.hashes))
    in_all = np.bincount(word, minlength=len(table.hashes))
    # How far a word's toxic texts exceed what its frequency leads to expect, in standard deviations.
    expected = in_all * labels.mean()
    telling = (in_toxic - expected) / np.sqrt(expected + 1)

    chosen = np.argsort(-np.abs(telling), kind="stable")[:VOCABULARY]
    chosen = chosen[np.argsort(table.hashes[chosen])]
    network = Network(table.hashes[chosen])
    network.weights["word"][:-1, 0] = np.clip(telling[chosen], -5, 5) / 2
    steps, text = windows(table)
    best = np.append(telling, telling.min() - 1)[steps].max(axis=1)
    order = np.lexsort((-best, text))
    place = np.arange(len(order)) - np.searchsorted(text[order], text[order])
    chosen = order[place < TEXT_WINDOWS]
    # A toxic text's best window shows its label; its other windows may be clean.
    chosen = chosen[(labels[text[chosen]] == 0) | (place[place < TEXT_WINDOWS] == 0)]
    fit(network, table, steps[chosen], labels[text[chosen]], UPDATES)
    model = ToxicityModel(network)
    highest = [model.highest(word_table(data, ends[a : b + 1])) for a, b in slices(ends, LEARNED_SLICE)]
    model.slope, model.offset = _line(np.concatenate(highest).astype(float), labels)
    return model


def _line(x: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic fit by Newton's method, held back a little to stay finite."""
    rows, weights = np.stack([x, np.ones_like(x)], axis=1), np.array([1.0, 0.0])
    for _ in range(30):
        p = sigmoid(rows @ weights)
        pull = 0.01 * (weights - [1.0, 0.0])
        hessian = (rows * (p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(2)
        step = np.linalg.solve(hessian, rows.T @ (p - labels) + pull)
        weights -= np.clip(step, -1, 1)
    return max(float(weights[0]), 0.05), float(weights[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a ``toxicity`` column from 0 to 1: the most toxic of all overlapping windows decides.

    Empty and null texts are scored as texts without words.  All columns and rows are kept.
    """
    text_session(docs.sparkSession)
    name = "toxicity"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = utf8(batch.column("text"))
            scores = [model.scores(data, ends[a : b + 1]) for a, b in slices(ends)]
            column = pa.array(np.concatenate(scores) if scores else [], pa.float64())
            kept = [c for c in batch.schema.names if c != name]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), column], [*kept, name])

    schema = docs.drop(name).schema.add(name, "double")
    return docs.mapInArrow(score, schema)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learns from ``labels`` (doc_id, toxic) of the texts in ``docs``, leaving out the held-out quarter.

    The sample holds a larger share of toxic texts than a large table does, so the offset is moved
    to the share among all labels; otherwise a text's score would grow with the table.
    """
    sample = labelled_sample(docs, labels)
    model = train(sample)
    toxic = sum(label for _, label in sample)
    if 0 < toxic < len(sample):
        counts = {r.toxic: r["count"] for r in learned_labels(labels).groupBy("toxic").count().collect()}
        model.offset += float(np.log(counts[1] / counts[0]) - np.log(toxic / (len(sample) - toxic)))
    return model
