"""Find benchmark items inside documents by containment search.

A test item is short and a document may be long, so their similarity says
little; what counts is the share of the item's shingles that the document
contains. Items are grouped by size, and each is known by its smallest shingle
hashes, as many as its size group needs. A document that holds enough of them
is a candidate, and all of the item's shingles then decide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.tables import small

WORDS = 5
CONTAINED = 0.8
# Smallest hashes that stand for an item of up to so many shingles, and how
# many of them a candidate holds at least. With 80% of its shingles in a
# document, an item is missed less than once in 10,000 times.
SIZE_GROUPS = ((16, 16, 8), (64, 20, 8), (256, 24, 10), (None, 32, 14))


def shingled(df: DataFrame, *keep: str) -> DataFrame:
    """Add ``shingles``: hashes of each run of five words. Words are runs of
    letters and digits in lower case; null texts have none."""
    return (
        df.select(*keep, F.split(F.lower(F.col("text").cast("string")), r"[^\p{L}\p{N}]+").alias("_w"))
        .select(*keep, F.expr("transform(array_remove(_w, ''), x -> xxhash64(x))").alias("_w"))
        .select(
            *keep,
            F.expr(
                f"transform(slice(_w, 1, greatest(size(_w) - {WORDS - 1}, 0)),"
                " (x, i) -> xxhash64(x, _w[i + 1], _w[i + 2], _w[i + 3], _w[i + 4]))"
            ).alias("shingles"),
        )
    )


def contaminated(docs: DataFrame, items: DataFrame, containment: float = CONTAINED) -> DataFrame:
    """Pairs of documents and items where the document contains ``containment``
    or more of the item's distinct five-word shingles.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored, repeated rows count once. Returns doc_id, item_id, containment.
    Null or empty texts and items of under five words are in no pair."""
    sets = (
        shingled(items.select("item_id", "text"), "item_id")
        .select("item_id", F.explode_outer("shingles").alias("shingle"))
        .where("shingle IS NOT NULL")
        .distinct()
        .groupBy("item_id")
        .agg(F.sort_array(F.collect_set("shingle")).alias("all"))
        .withColumn("n", F.size("all"))
    )
    minima, needed = F.lit(SIZE_GROUPS[-1][1]), F.lit(SIZE_GROUPS[-1][2])
    for most, k, hits in SIZE_GROUPS[-2::-1]:
        minima, needed = F.when(F.col("n") <= most, k).otherwise(minima), F.when(F.col("n") <= most, hits).otherwise(needed)
    sketches = sets.withColumn("k", F.least(minima, "n")).select(
        "item_id", F.least(needed, F.ceil(F.col("k") * containment / 2)).alias("needed"), F.explode(F.expr("slice(all, 1, k)")).alias("shingle")
    )
    # The outer form keeps Spark from testing each array for emptiness first,
    # which would compute it twice over.
    hits = (
        shingled(docs.select("doc_id", "text"), "doc_id")
        .select("doc_id", F.explode_outer("shingles").alias("shingle"))
        .join(small(sketches), "shingle")
        .distinct()
    )
    candidates = hits.groupBy("doc_id", "item_id").agg(F.count("*").alias("hits"), F.first("needed").alias("needed"))
    candidates = candidates.where("hits >= needed").select("doc_id", "item_id")
    held = shingled(docs.select("doc_id", "text").join(candidates, "doc_id"), "doc_id", "item_id")
    return (
        held.join(small(sets.select("item_id", "all", "n"), "n"), "item_id")
        .select("doc_id", "item_id", (F.size(F.array_intersect("all", "shingles")) / F.col("n")).alias("containment"))
        .where(F.col("containment") >= containment)
        .distinct()
    )
