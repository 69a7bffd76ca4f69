"""Prepares a document collection for training, one stored stage after another.

Each stage takes (spark, docs, folder), works on all documents that the stage before it kept
and returns the columns of ``documents``; the last one returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cashloom.llm import decontaminate, jaccard, packing, personal_data, toxicity
from cashloom.llm.jobs import table
from cashloom.llm.tables import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = toxicity.toxicity_model(docs, table(spark, folder, "labels"))
    scored = toxicity.score_toxicity(docs, model)
    return scored.filter(scored["toxicity"] < toxicity.THRESHOLD).select(docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares most of its shingles."""
    return jaccard.one_of_each_group(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_leaks(docs, table(spark, folder, "benchmark"))


def mask_personal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each document's tokens in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("similar", drop_similar),
    ("leaks", drop_leaks),
    ("personal", mask_personal),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Runs all stages on the ``documents`` table of ``folder``; each result is written and read again."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"stage-{name}")
    return docs
