"""Tells the language of texts from averaged vectors of hashed subwords.

Each text is the mean of the vectors of its letter sequences of three and four bytes, hashed into a
fixed number of buckets; a linear softmax over that mean gives the languages' probabilities.  Both are
trained with numpy by stochastic gradient descent.  A part of the sample that is not trained on
calibrates the probabilities and the limit below which a prediction is not to be relied on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashloom.llm.tables import record_batch, slices, text_session, utf8

BUCKETS = 1 << 14
VECTOR = 16
# Labelled texts to learn from, dealt evenly over the languages.
SAMPLE_TEXTS = 3000
EPOCHS = 12
BATCH = 64
RATE = 5.0
# One subword is a small share of a text, so its vector takes longer steps than the softmax.
VECTOR_RATE = 100.0
# Of the accepted calibration texts at most this share may be wrong.
ACCEPTED_ERRORS = 0.01
UNKNOWN = "und"

LETTER = np.zeros(256, bool)
LETTER[0x80:] = True
LETTER[ord("a") : ord("z") + 1] = True


def subwords(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of each subword of lower-cased texts that lie end to end in ``data``.

    A subword is three or four bytes of which only the outer two may lie outside a word; all bytes
    outside words count as one blank.
    """
    base, lengths = int(offsets[0]), np.diff(offsets)
    # Two blanks around each text keep subwords inside it.
    spaced = np.full(int(offsets[-1]) - base + 2 * len(lengths) + 2, ord(" "), np.uint8)
    text = np.repeat(np.arange(len(lengths)), lengths)
    spaced[np.arange(len(text)) + 2 * text + 1] = data[base : offsets[-1]]
    letter = LETTER[spaced]
    codes = np.where(letter, spaced, 0).astype(np.uint32)
    owner = np.repeat(np.arange(len(lengths) + 1), np.append(lengths + 2, 2))
    three = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
    four = three[:-1] << 8 | codes[3:]
    in_three = np.flatnonzero(letter[1:-1])
    in_four = np.flatnonzero(letter[1:-2] & letter[2:-1])
    found = np.concatenate([three[in_three], four[in_four] ^ np.uint32(0x5BD1E995)])
    buckets = (found * np.uint32(2654435761)) >> np.uint32(33 - BUCKETS.bit_length())
    return np.concatenate([owner[in_three], owner[in_four]]), buckets.astype(np.int64)


def lowered(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return utf8(pc.utf8_lower(column.cast(pa.large_string())))


def usable_label() -> Column:
    """Whether a document may be learned from: its label is known and not kept for testing."""
    return F.col("lang").isNotNull() & ~held_out()


def held_out() -> Column:
    """Whether a document's language is kept for testing, by its doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


@dataclass
class LanguageModel:
    """Log-odds of each language for each bucket; their mean over a text's subwords decides."""

    languages: list[str]
    table: np.ndarray
    start: np.ndarray
    sharpness: float = 1.0
    accepted_from: float = 0.0

    def chances(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of each language for each text."""
        text, buckets = subwords(data, offsets)
        rows = len(offsets) - 1
        sums = [np.bincount(text, column[buckets], rows)[:rows] for column in self.table.T]
        counts = np.maximum(1, np.bincount(text, minlength=rows)[:rows])
        return softmax(self.sharpness * (np.stack(sums, axis=1) / counts[:, None]) + self.start)


def softmax(logits: np.ndarray) -> np.ndarray:
    shares = np.exp(logits - logits.max(axis=1, keepdims=True))
    return shares / shares.sum(axis=1, keepdims=True)


def labelled_sample(docs: DataFrame) -> pa.Table:
    """(lang, buckets, shares) of at most ``SAMPLE_TEXTS`` labelled texts, dealt evenly over the languages.

    Ids are chosen first.  The tasks then send how large a share of a text's subwords falls in each
    bucket, so texts of any length are learned from as a whole and no text reaches the driver.
    """
    usable = docs.filter(usable_label() & has_letter())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ranked = usable.select("doc_id", "lang").distinct().withColumn("place", F.row_number().over(order))
    ranked = ranked.filter(F.col("place") <= SAMPLE_TEXTS).orderBy("place", "lang").limit(SAMPLE_TEXTS)
    chosen = usable.select("doc_id", "lang", "text").join(F.broadcast(ranked), ["doc_id", "lang"])
    chosen = chosen.groupBy("place", "lang").agg(F.min("text").alias("text"))
    schema = pa.schema(
        [("place", pa.int32()), ("lang", pa.string()), ("buckets", pa.list_(pa.int32())), ("shares", pa.list_(pa.float32()))]
    )

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = lowered(batch.column("text"))
            found = [np.unique(subwords(data, ends[k : k + 2])[1], return_counts=True) for k in range(batch.num_rows)]
            columns = [b for b, _ in found], [n / n.sum() for _, n in found]
            yield record_batch(schema, batch.column("place"), batch.column("lang"), *columns)

    spark_schema = "place int, lang string, buckets array<int>, shares array<float>"
    return chosen.mapInArrow(shares, spark_schema).toArrow().sort_by([("place", "ascending"), ("lang", "ascending")])


def language_model(docs: DataFrame) -> LanguageModel | None:
    """Learns from the labelled texts of ``docs`` (doc_id, lang, text); None if there are none.

    The sample holds the languages in equal parts, so their probabilities are moved to the shares
    among all labelled texts.
    """
    text_session(docs.sparkSession)
    sample = labelled_sample(docs)
    if not sample.num_rows:
        return None
    model = train(sample)
    counts = docs.filter(usable_label() & has_letter()).groupBy("lang").count()
    counts = dict(counts.filter(F.col("lang").isin(model.languages)).collect())
    model.start = model.start + np.log([counts[name] / sum(counts.values()) for name in model.languages])
    return model


def train(sample: pa.Table) -> LanguageModel:
    """Fits subword vectors and the softmax on four fifths of the sample and calibrates on the rest."""
    languages = sorted(set(sample.column("lang").to_pylist()))
    labels = np.searchsorted(languages, sample.column("lang").to_pylist())
    lists = sample.column("buckets").combine_chunks()
    ends = np.append(lists.offsets.to_numpy(), 0)[: len(labels) + 1]
    buckets = lists.flatten().to_numpy()
    shares = sample.column("shares").combine_chunks().flatten().to_numpy()

    def dense(rows: np.ndarray) -> np.ndarray:
        out = np.zeros((len(rows), BUCKETS), np.float32)
        for k, row in enumerate(rows):
            out[k, buckets[ends[row] : ends[row + 1]]] = shares[ends[row] : ends[row + 1]]
        return out

    random = np.random.default_rng(11)
    order = random.permutation(len(labels))
    kept, learned = order[: len(order) // 5], order[len(order) // 5 :]
    vectors = random.uniform(-1, 1, (BUCKETS, VECTOR)).astype(np.float32)
    softmax_weights = np.zeros((VECTOR, len(languages)), np.float32)
    steps = EPOCHS * -(-len(learned) // BATCH)
    for step in range(steps):
        rows = learned[random.integers(0, len(learned), BATCH)]
        seen = dense(rows)
        means = seen @ vectors
        error = softmax(means @ softmax_weights)
        error[np.arange(len(rows)), labels[rows]] -= 1
        error *= RATE * (1 - step / steps) / len(rows)
        change = seen.T @ (error @ softmax_weights.T)
        softmax_weights -= means.T @ error
        vectors -= VECTOR_RATE * change
    model = LanguageModel(languages, (vectors @ softmax_weights).astype(float), np.zeros(len(languages)))
    if len(kept):
        calibrate(model, np.concatenate([dense(kept[k : k + BATCH]) @ model.table for k in range(0, len(kept), BATCH)]), labels[kept])
    return model


def calibrate(model: LanguageModel, logits: np.ndarray, labels: np.ndarray) -> None:
    """Sets how sharply log-odds count, by the likelihood of unseen labels, and the limit of acceptance."""
    rows = np.arange(len(labels))
    choices = np.geomspace(0.05, 20, 60)
    loss = [-np.log(softmax(c * logits)[rows, labels] + 1e-12).mean() for c in choices]
    model.sharpness = float(choices[int(np.argmin(loss))])
    chances = softmax(model.sharpness * logits)
    top = chances.max(axis=1)
    order = np.argsort(-top, kind="stable")
    wrong = np.cumsum(chances.argmax(axis=1)[order] != labels[order])
    good = np.flatnonzero(wrong <= ACCEPTED_ERRORS * (rows + 1))
    model.accepted_from = float(top[order][good[-1]]) if len(good) else 1.0


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score, accepted) of each row of ``docs``.

    ``lang_pred`` is the likeliest learned language and ``score`` its probability; ``accepted`` tells
    whether that is enough to rely on.  Null texts and texts without a letter are ``und`` with score 0,
    and so is every text if there was nothing to learn from.
    """
    text_session(docs.sparkSession)
    docs = docs.select("doc_id", "text", has_letter().alias("has_letter"))
    schema = docs.select("doc_id").schema.add("lang_pred", "string").add("score", "double").add("accepted", "boolean")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            known = np.flatnonzero(batch.column("has_letter").to_numpy(zero_copy_only=False))
            if model and len(known):
                data, ends = lowered(batch.column("text").take(pa.array(known)))
                chances = np.concatenate([model.chances(data, ends[a : b + 1]) for a, b in slices(ends)])
                names[known] = np.array(model.languages, object)[chances.argmax(axis=1)]
                scores[known] = chances.max(axis=1)
            accepted = (scores >= model.accepted_from) & (names != UNKNOWN) if model else np.zeros(batch.num_rows, bool)
            columns = [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores), pa.array(accepted)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(predict, schema)
