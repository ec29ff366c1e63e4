"""Cheap approximate summaries for very large tables.

* Column profiles with HyperLogLog++ distinct counts: no shuffle of values.
* Amount quantiles per purpose with Greenwald-Khanna sketches, merged
  map-side.
* Frequent borrowers by a two-pass heavy-hitter search: a bounded
  frequent-items summary proposes at most ``1/support`` candidates, then
  only rows of those candidates are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.operators.profiling import profile_tables


def approx_column_profile(tables: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Exact row and null counts with a HyperLogLog++ distinct count per
    column (one sketch per column, merged map-side)."""
    return profile_tables(tables, distinct="approx", rsd=rsd).select(
        "dataset_name",
        "column_name",
        "row_count",
        "null_count",
        F.col("distinct_count").alias("approx_distinct"),
    )


def amount_quantiles(loans: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the amount per
    purpose; rank error at most ``1/accuracy`` of the group's amounts."""
    return (
        loans.where(F.col("purpose").isNotNull())
        .groupBy("purpose")
        .agg(
            F.count("loan_amount").alias("loans"),
            F.percentile_approx("loan_amount", [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
        .select(
            "purpose",
            "loans",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def frequent_borrowers(loans: DataFrame, share: float = 0.01) -> DataFrame:
    """Borrowers holding at least ``share`` of the loan rows with a borrower.

    Pass one summarises the ids with Spark's frequent-items sketch at a
    lower support, which keeps at most about ``1/support`` candidates and
    misses no id above the support. Pass two counts the candidates' rows
    exactly; the candidate list is bounded, so it is broadcast.
    """
    rows = loans.where(F.col("customer_id").isNotNull()).select("customer_id")
    total = rows.select(F.count(F.lit(1))).scalar()
    support = share / 2
    candidates = rows.stat.freqItems(["customer_id"], support).select(
        F.explode("customer_id_freqItems").alias("customer_id")
    )
    return (
        rows.join(F.broadcast(candidates), "customer_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("est_rows"))
        .where(F.col("est_rows") >= total * share)
    )
