"""How soon loans default, counting loans still running only for as long as
they were watched (the product-limit estimate of survival)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.dates import month_number

DEFAULTED = ("Default", "Charged Off")


def default_timing(loans: DataFrame) -> DataFrame:
    """issue_year, months, at_risk, defaults, share_good for every number of
    months after which some loan of the year defaulted.

    A loan is watched from its first delivery to that of its first default or,
    without one, to the latest delivery of any loan. Loans that had defaulted
    when first delivered, and those without an id or issue year, are left out.
    """
    defaulted = F.when(F.col("loan_status").isin(*DEFAULTED), F.col("landed_at"))
    latest = loans.agg(month_number(F.max("landed_at")).alias("latest"))
    each = loans.where("loan_id IS NOT NULL").groupBy("loan_id").agg(
        F.min("landed_at").alias("first"), F.min(defaulted).alias("default"), F.min("issue_year").alias("issue_year")
    )
    watched = each.where("issue_year IS NOT NULL AND (default IS NULL OR default > first)").join(F.broadcast(latest))
    until = F.coalesce(month_number(F.col("default")), F.col("latest"))
    months = watched.groupBy("issue_year", (until - month_number(F.col("first"))).alias("months")).agg(
        F.count(F.lit(1)).alias("loans"), F.count("default").alias("defaults")
    )
    # From here on one row per issue year and month.
    by_year = Window.partitionBy("issue_year").orderBy("months")
    at_risk = months.withColumn("at_risk", F.sum("loans").over(by_year.rowsBetween(0, Window.unboundedFollowing)))
    left = at_risk.where("defaults > 0").withColumn("left", 1 - F.col("defaults") / F.col("at_risk"))
    shares = F.collect_list("left").over(by_year.rowsBetween(Window.unboundedPreceding, 0))
    return left.select("issue_year", "months", "at_risk", "defaults", F.aggregate(shares, F.lit(1.0), lambda a, x: a * x).alias("share_good"))
