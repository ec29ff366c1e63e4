"""Profiles of deliveries that add up.

Each delivery leaves one small row per column: exact counts, a sketch of its
distinct texts (HyperLogLog) and a sketch of its numbers' ranks (KLL). Sketches
merge as counts add, so the profile of everything delivered so far comes from
stored rows alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.dates import utc_month
from lendwise.functions.numbers import parse_decimal
from lendwise.functions.tokens import without_token

# Distinct counts: standard error 0.6%. Ranks: off by about 0.2% of all numbers.
DISTINCT_BITS, RANK_SIZE = 15, 2000


def delivery_profiles(files: DataFrame, cells: DataFrame) -> DataFrame:
    """One row per file and column: path, column_name, dataset_name, month,
    row_count, null_count, numbers, distinct_sketch, rank_sketch."""
    value = without_token(F.col("value"))
    number = parse_decimal(value)
    profiles = cells.groupBy("path", "column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(value.isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count(number).alias("numbers"),
        F.hll_sketch_agg(value, DISTINCT_BITS).alias("distinct_sketch"),
        F.kll_sketch_agg_double(number, RANK_SIZE).alias("rank_sketch"),
    )
    return profiles.join(files.select("path", "dataset_name", utc_month(F.col("delivered_at")).alias("month")), "path")


def running_profile(profiles: DataFrame) -> DataFrame:
    """dataset_name, column_name, month, row_count, null_count, numbers,
    approx_distinct, approx_median: all deliveries up to the end of each month
    in which one with that column came."""
    key = ["dataset_name", "column_name"]
    sums = {c: F.sum(c) for c in ("row_count", "null_count", "numbers")}
    sketches = {"distinct_sketch": F.hll_union_agg("distinct_sketch"), "rank_sketch": F.kll_merge_agg_double("rank_sketch", RANK_SIZE)}
    months = profiles.groupBy(*key, "month").agg(*(c.alias(n) for n, c in (sums | sketches).items()))
    so_far = Window.partitionBy(*key).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    total = months.select(*key, "month", *(c.over(so_far).alias(n) for n, c in (sums | sketches).items()))
    return total.select(
        *key,
        "month",
        *sums,
        F.hll_sketch_estimate("distinct_sketch").alias("approx_distinct"),
        F.when(F.col("numbers") > 0, F.kll_sketch_get_quantile_double("rank_sketch", F.lit(0.5))).alias("approx_median"),
    )
