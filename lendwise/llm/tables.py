"""Tables that llm jobs read and store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.session import new_folder

# Rows of a few numbers each that may be sent to every executor, and numbers
# in all where rows hold arrays.
BROADCAST_ROWS, BROADCAST_NUMBERS = 1_000_000, 4_000_000


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back: later steps use it
    more than once, and a lost executor costs none of the work behind it."""
    spark = df.sparkSession
    path = new_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small(df: DataFrame, numbers: str = "1") -> DataFrame:
    """Offer a table for broadcast only if it is known to be small. ``numbers``
    says how many numbers a row's arrays hold."""
    rows, held = df.limit(BROADCAST_ROWS + 1).agg(F.count("*"), F.sum(F.expr(numbers))).first()
    return F.broadcast(df) if rows <= BROADCAST_ROWS and (held or 0) <= BROADCAST_NUMBERS else df


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has columns a and b (comparable ids, any order, repeats and
    self-links allowed). Returns node, component for nodes that have a link to
    another node. Alternates the two star operations: each node sends its larger neighbours to
    its smallest one, then its smaller neighbours too. Chains shorten to
    stars in a number of rounds that grows with the logarithm of their length.
    """
    edges = links.where("a <> b").selectExpr("greatest(a, b) AS u", "least(a, b) AS v").distinct()
    edges = stored(edges, "links")
    state = None
    while True:
        both = edges.unionByName(edges.selectExpr("v AS u", "u AS v"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).selectExpr("u", "least(u, m) AS m")
        large = both.join(least, "u").where("v > u AND v <> m").selectExpr("v AS u", "m AS v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").selectExpr("v AS u", "m AS v").unionByName(least.selectExpr("u", "m AS v"))
        edges = stored(small.distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.selectExpr("v AS node", "v AS component").distinct()
    return edges.selectExpr("u AS node", "v AS component").unionByName(roots)
