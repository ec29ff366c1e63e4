"""Turn raw documents into packed training sequences.

Each stage takes (session, documents, folder of tables) and returns what it
keeps; its result is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwise.llm import decontamination, near_duplicates, packing, personal, quality
from lendwise.llm.jobs import GOOD, tokenizer_file
from lendwise.llm.tables import read, stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = read(spark, folder, "labels").selectExpr("doc_id", "quality AS good")
    return quality.good_documents(docs, quality.learn(docs, labels), GOOD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    more = near_duplicates.near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(more, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    found = decontamination.contaminated(docs, read(spark, folder, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts."""
    return personal.redact(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and place their ids in training sequences."""
    return packing.packed_documents(docs, tokenizer_file(), with_ids=True)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
