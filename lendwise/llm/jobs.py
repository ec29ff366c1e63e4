"""Corpus jobs: each takes a session and a folder of tables and returns one
row per document, vector or finding."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm import (
    decontamination,
    embeddings,
    merged_tokens,
    near_duplicates,
    packing,
    personal,
    quality,
    repeated_passages,
    repeated_windows,
    secrets,
)
from lendwise.llm.spans import joined
from lendwise.llm.tables import read, stored

# The model's score from which a document counts as good.
GOOD = 0.3
# A fifth of the documents is kept from training, to measure the model on.
HELD_OUT = "crc32(cast(cast(doc_id AS string) AS binary)) % 5 = 0"


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _count(spans: str, kind: str) -> Column:
    """n_KIND: how many of the spans are of that kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    training = F.expr(f"NOT ({HELD_OUT})")
    model = quality.learn(docs.where(training), labels.where(training).selectExpr("doc_id", "quality AS good"))
    return quality.score(docs, model).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items: doc_id, item_id, containment."""
    return decontamination.contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of known forms, their digest, spans."""
    found = secrets.secret_spans(read(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *(_count("base", kind) for kind in secrets.KINDS[:3]),
        F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, class_id, kept."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"))


def personal_data_found(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, digest, spans."""
    found = stored(personal.proposals(read(spark, folder, "documents"), "doc_id"), "personal")
    return personal.select(found, personal.learn(found)).select(
        "doc_id",
        *(_count("base", kind) for kind in personal.KINDS[:4]),
        F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in training sequences."""
    return packing.packed_documents(read(spark, folder, "documents"), tokenizer_file())


def repeated_windows_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without words an earlier one has."""
    return repeated_windows.without_repeats(read(spark, folder, "documents")).drop("kept")


def passages_shared(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 or more words that several documents have."""
    return repeated_passages.repeated_passages(read(spark, folder, "documents"))


def near_embedding_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of close embeddings: vec_id, n_links, component_id, kept."""
    return embeddings.near_embeddings(read(spark, folder, "embeddings"))


def tokens_and_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by words and decoded again: number of tokens,
    digests of the ids and of the decoded text."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = merged_tokens.encoded(read(spark, folder, "documents"), tokenizer)
    return merged_tokens.decoded(encoded, tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(merged_tokens.ids_as_text(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
