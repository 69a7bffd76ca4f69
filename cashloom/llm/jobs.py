"""Text jobs over a folder of tables, each run on every row of its whole table.

Each function takes (spark, folder) and returns a digest of its operator's result, small
enough to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cashloom.llm import (
    codes,
    decontaminate,
    jaccard,
    language,
    neighbours,
    packing,
    passages,
    personal_data,
    ranking,
    repeats,
    token_counts,
    token_files,
    toxicity,
)
from cashloom.session import new_work_dir

QUERY_EVERY = 100


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur more than once."""
    cut = repeats.remove_repeats(table(spark, folder, "documents"), keep_first=False)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of each document, learned from three quarters of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.toxicity_model(docs, table(spark, folder, "labels"))
    score = F.col("toxicity")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        toxicity.held_out().alias("held_out"),
        score.alias("score"),
        (score >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, and whether it exceeds the context length."""
    return token_counts.count_tokens(table(spark, folder, "documents"))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts of the strict kinds and all spans."""
    found = personal_data.find_personal_data(table(spark, folder, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        number = personal_data.KINDS.index(kind)
        return F.size(F.filter("base", lambda s: s["kind"] == number)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in ("email", "ip", "card", "phone")]
    base = F.sha2(personal_data.described("base").cast("binary"), 256)
    return found.select(
        "doc_id", *counts, base.alias("base_sha256"), personal_data.described("spans").alias("spans")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and group of each document."""
    return jaccard.similar_groups(table(spark, folder, "documents"))


def written_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files and returns what the files hold."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), path)
    return token_files.token_digests(spark, path)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document's tokens in training sequences."""
    return packing.pack_documents(table(spark, folder, "documents"))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return decontaminate.benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that a document shares, almost word for word, with an earlier one."""
    return passages.shared_passages(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors of every hundredth vector."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learned from three quarters of the known ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = language.predict_languages(docs, language.language_model(docs))
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score", "accepted")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Short code of each vector with its error, and the digest of the codebooks behind the codes."""
    vectors = codes.usable_vectors(table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    codebooks = codes.fit_codebooks(vectors)
    coded = codes.with_label_error(codes.encode(vectors, codebooks))
    code = F.array_join(F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")), "")
    digest = F.lit(codes.fingerprint(codebooks)).alias("codebooks_sha256")
    return coded.select("vec_id", code.alias("code"), "error", "label_error", digest)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return ranking.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
