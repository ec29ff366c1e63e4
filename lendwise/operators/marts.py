"""Derived loan columns and the four reporting marts.

Scale notes. Loans outnumber borrowers and one borrower may hold a large
share of all loans, so the segment marts never join loan rows to borrower
rows. Loans are first reduced to one row of partial sums per borrower
(Spark combines these map-side, which also absorbs a hot borrower), and
borrowers to one row per (borrower, segment) with its multiplicity. Joining
the two small sides and summing ``partial * multiplicity`` gives exactly
what the row-level join followed by grouping would, because every loan row
matching k borrower rows counts k times.

The regional marts likewise reduce loans to one row per loan id before
joining the regional extract, and apply the state fan-out to the handful of
regional totals rather than to the loan rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions import formatting as fmt
from lendwise.functions.classify import (
    approval_class,
    is_approved,
    is_high_risk,
    one_period_return,
    risk_class,
)
from lendwise.functions.numbers import ratio
from lendwise.session import shared_root

APPROVAL_KEYS = ["home_ownership", "employment_length", "verification_status"]
PERFORMANCE_KEYS = ["home_ownership", "verification_status"]
BORROWER_SUMS = ("n", "approved", "high", "amount_sum", "amount_n", "ret_sum", "ret_n")
REGION_SUMS = ("total", "rate_sum", "rate_n", "term_sum", "term_n")


def classify_loans(loans: DataFrame) -> DataFrame:
    """Approval class, risk class and one-period return of each loan row."""
    return loans.select(
        "loan_id",
        "customer_id",
        "loan_status",
        "loan_amount",
        "interest_rate",
        approval_class(F.col("loan_status")).alias("loan_approval"),
        risk_class(F.col("loan_status")).alias("risk"),
        one_period_return(F.col("loan_amount"), F.col("interest_rate")).alias("loan_return"),
    )


def loans_with_customers(
    loans: DataFrame,
    customers: DataFrame,
    match_null_keys: bool = False,
) -> DataFrame:
    """Every loan row with its borrower's attributes (left join on the
    cleaned id). A loan matching k borrower rows appears k times; a null id
    matches nothing unless ``match_null_keys``, in which case null ids match
    each other.

    The loans of a borrower who holds many, and those without an id, are left
    to Spark's adaptive join, which splits a key that is too large for a task.
    """
    others = [c for c in customers.columns if c != "customer_id"]
    if match_null_keys:
        right = customers.withColumnRenamed("customer_id", "__borrower")
        joined = loans.join(right, F.col("customer_id").eqNullSafe(F.col("__borrower")), "left")
        return joined.select(*loans.columns, *others)
    return loans.join(customers, "customer_id", "left").select(*loans.columns, *others)


def borrower_segments(customers: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (borrower, segment) with how many borrower rows hold it."""
    cond = F.col("customer_id").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return customers.where(cond).groupBy("customer_id", *keys).agg(F.count(F.lit(1)).alias("k"))


def borrower_partials(loans: DataFrame) -> DataFrame:
    """Per borrower: loan rows, approved rows, high-risk rows, and the sums
    and counts behind the mean amount and mean return.

    These are additive: the partials of two sets of loan rows, summed per
    borrower, equal the partials of their union, so a stream can keep one
    set per batch.
    """
    ret = one_period_return(F.col("loan_amount"), F.col("interest_rate"))
    status = F.col("loan_status")
    return (
        loans.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(is_approved(status)).alias("approved"),
            F.count_if(is_high_risk(status)).alias("high"),
            F.sum("loan_amount").alias("amount_sum"),
            F.count("loan_amount").alias("amount_n"),
            F.sum(ret).alias("ret_sum"),
            F.count(ret).alias("ret_n"),
        )
    )


def merge_borrower_partials(partials: DataFrame) -> DataFrame:
    """Sum partials kept per batch into one row per borrower."""
    return partials.groupBy("customer_id").agg(
        *[F.sum(c).alias(c) for c in BORROWER_SUMS]
    )


def approval_from_partials(partials: DataFrame, customers: DataFrame) -> DataFrame:
    return approval_from_sums(segment_sums(partials, borrower_segments(customers, APPROVAL_KEYS), APPROVAL_KEYS))


def performance_from_partials(partials: DataFrame, customers: DataFrame) -> DataFrame:
    return performance_from_sums(segment_sums(partials, borrower_segments(customers, PERFORMANCE_KEYS), PERFORMANCE_KEYS))


def segment_sums(partials: DataFrame, segments: DataFrame, keys: list[str]) -> DataFrame:
    """Borrower partials summed per segment, each borrower as often as the
    segment holds them. These are additive too, and as few as the segments."""
    joined = partials.join(segments, "customer_id")
    return joined.groupBy(*keys).agg(*[F.sum(F.col(c) * F.col("k")).alias(c) for c in BORROWER_SUMS])


def merge_segment_sums(sums: DataFrame, keys: list[str]) -> DataFrame:
    return sums.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in BORROWER_SUMS])


def approval_from_sums(sums: DataFrame) -> DataFrame:
    return sums.select(
        *APPROVAL_KEYS,
        ratio(F.col("approved"), F.col("n")).alias("approval_rate"),
        ratio(F.col("amount_sum"), F.col("amount_n")).alias("loan_amount"),
    )


def performance_from_sums(sums: DataFrame) -> DataFrame:
    return sums.select(
        *PERFORMANCE_KEYS,
        ratio(F.col("ret_sum"), F.col("ret_n")).alias("avg_return"),
        ratio(F.col("high"), F.col("n")).alias("high_risk_rate"),
    )


def approval_rate_by_segment(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of loans in good standing and mean amount per borrower segment.

    Segments are (home_ownership, employment_length, verification_status);
    rows without a borrower or with a null key drop out. The share divides by
    all rows of the segment, whatever their status.
    """
    return approval_from_partials(borrower_partials(loans), customers)


def performance_by_segment(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean one-period return and high-risk share per (home_ownership,
    verification_status), over loans joined to their borrowers."""
    return performance_from_partials(borrower_partials(loans), customers)


def loan_partials(loans: DataFrame) -> DataFrame:
    """Per loan id: its rows and the sums and counts of rate and term
    (additive, like :func:`borrower_partials`)."""
    return loans.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("interest_rate").alias("rate_sum"),
        F.count("interest_rate").alias("rate_n"),
        F.sum("loan_term").alias("term_sum"),
        F.count("loan_term").alias("term_n"),
    )


def merge_loan_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("loan_id").agg(
        *[F.sum(c).alias(c) for c in ("k", "rate_sum", "rate_n", "term_sum", "term_n")]
    )


def purpose_year_counts(loans: DataFrame) -> DataFrame:
    """Loan rows per (purpose, issue_year), both non-null (additive)."""
    return (
        loans.where(F.col("purpose").isNotNull() & F.col("issue_year").isNotNull())
        .groupBy("purpose", "issue_year")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def merge_purpose_year_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("purpose", "issue_year").agg(F.sum("rows").alias("rows"))


def regional_stats(loan_with_region: DataFrame, loans: DataFrame) -> DataFrame:
    """Per region: total amount and the sums behind the mean rate and term.

    Each regional row takes rate and term from every loan row with its
    loan id (k matches count k times, none counts once with nulls); the
    amount is the regional row's own.
    """
    return regional_stats_from_partials(regional_loans(loan_with_region), loan_partials(loans))


def regional_loans(loan_with_region: DataFrame) -> DataFrame:
    """Rows of one loan and region added up, null ids included, so that no id
    brings more rows to a join than there are regions."""
    return (
        loan_with_region.where(F.col("region").isNotNull())
        .groupBy("loan_id", "region")
        .agg(F.sum("loan_amount").alias("amount"), F.count(F.lit(1)).alias("times"))
    )


def regional_stats_from_partials(regional: DataFrame, per_loan: DataFrame) -> DataFrame:
    joined = regional.join(per_loan, "loan_id", "left")
    return _region_sums(joined, F.coalesce(F.col("k"), F.lit(1)))


def added_regional_stats(regional: DataFrame, per_loan: DataFrame, earlier: DataFrame) -> DataFrame:
    """What more loan rows add to the sums of :func:`regional_stats`.

    A regional row without loan rows already counts once, so the first row of a
    loan that is not among the ``earlier`` ids adds nothing to the total."""
    seen = earlier.join(per_loan.select("loan_id"), "loan_id", "left_semi").distinct().withColumn("seen", F.lit(1))
    joined = regional.join(per_loan.join(seen, "loan_id", "left"), "loan_id")
    return _region_sums(joined, F.col("k") - F.when(F.col("seen").isNull(), 1).otherwise(0))


def _region_sums(joined: DataFrame, copies) -> DataFrame:
    return joined.groupBy("region").agg(
        F.sum(F.col("amount") * copies).alias("total"),
        *[F.sum(F.col(c) * F.col("times")).alias(c) for c in REGION_SUMS[1:]],
    )


def merge_regional_stats(stats: DataFrame) -> DataFrame:
    return stats.groupBy("region").agg(*[F.sum(c).alias(c) for c in REGION_SUMS])


def _trend_columns(multiplier=None):
    total = F.coalesce(F.col("total"), F.lit(0.0))
    if multiplier is not None:
        total = total * multiplier
    return [
        total.alias("loan_amount"),
        ratio(F.col("rate_sum"), F.col("rate_n")).alias("interest_rate"),
        ratio(F.col("term_sum"), F.col("term_n")).alias("loan_term"),
    ]


def regional_loan_trends(loan_with_region: DataFrame, loans: DataFrame) -> DataFrame:
    """Total lent, mean rate and mean term per region, with true totals."""
    stats = regional_stats(loan_with_region, loans)
    return stats.select("region", *_trend_columns())


def regional_loan_trends_fan_out(
    loan_with_region: DataFrame, loans: DataFrame, states: DataFrame
) -> DataFrame:
    """Regional trends where each loan counts once per state row of its
    region (once when the region has none): totals are multiplied by the
    region's number of state rows, means are unchanged."""
    stats = regional_stats(loan_with_region, loans)
    per_region = states.where(F.col("region").isNotNull()).groupBy("region").agg(F.count(F.lit(1)).alias("states"))
    joined = stats.join(per_region, "region", "left")
    return joined.select("region", *_trend_columns(F.coalesce(F.col("states"), F.lit(1))))


def regional_trends_by_subregion(loan_with_region: DataFrame, loans: DataFrame, states: DataFrame) -> DataFrame:
    """Fan-out trends split by subregion: each subregion gets its region's
    total times its number of state rows, and its region's means. Regions
    without state rows, and null subregions, drop out."""
    stats = regional_stats(loan_with_region, loans)
    per_sub = (
        states.where(F.col("region").isNotNull() & F.col("sub_region").isNotNull())
        .groupBy("region", "sub_region")
        .agg(F.count(F.lit(1)).alias("states"))
    )
    joined = stats.join(per_sub, "region")
    return joined.select("region", "sub_region", *_trend_columns(F.col("states")))


def loan_purpose_trends(loans: DataFrame, purposes: DataFrame, yearly: DataFrame) -> DataFrame:
    """Loans per (purpose, issue_year), beside the outside yearly total.

    A loan counts once per lookup row listing its purpose, or once when
    none does. Counting happens before the lookups are joined, so the joins
    see one row per group.
    """
    return purpose_trends_from_counts(purpose_year_counts(loans), purposes, yearly)


def purpose_trends_from_counts(counts: DataFrame, purposes: DataFrame, yearly: DataFrame) -> DataFrame:
    listed = purposes.where(F.col("purpose").isNotNull()).groupBy("purpose").agg(F.count(F.lit(1)).alias("m"))
    with_mult = counts.join(listed, "purpose", "left")
    totals = yearly.where(F.col("issue_year").isNotNull()).select("issue_year", "loan_count")
    return with_mult.join(totals, "issue_year", "left").select(
        "purpose",
        "issue_year",
        (F.col("rows") * F.coalesce(F.col("m"), F.lit(1))).alias("loan_count_by_purpose"),
        "loan_count",
    )


def default_rate_by_purpose_year(loans: DataFrame) -> DataFrame:
    """Loan count, approval share and high-risk share per (purpose, year)."""
    status = F.col("loan_status")
    return (
        loans.where(F.col("purpose").isNotNull() & F.col("issue_year").isNotNull())
        .groupBy("purpose", "issue_year")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.count_if(is_approved(status)).alias("approved"),
            F.count_if(is_high_risk(status)).alias("high"),
        )
        .select(
            "purpose",
            "issue_year",
            "loans",
            ratio(F.col("approved"), F.col("loans")).alias("approval_rate"),
            ratio(F.col("high"), F.col("loans")).alias("high_risk_rate"),
        )
    )


# Report forms: the numeric marts with display columns, ascending by key.


def approval_rate_report(approval: DataFrame) -> DataFrame:
    return approval.select(
        *APPROVAL_KEYS,
        "loan_amount",
        fmt.whole_percent(F.col("approval_rate")).alias("Loan Approval Rate"),
        fmt.currency(F.col("loan_amount")).alias("Average Loan Amount (USD)"),
    ).orderBy(*APPROVAL_KEYS)


def regional_trends_report(trends: DataFrame) -> DataFrame:
    return trends.select(
        "region",
        fmt.thousands(F.col("loan_amount"), 0).alias("loan_amount"),
        fmt.percent_2dp(F.col("interest_rate")).alias("interest_rate"),
        fmt.padded_whole(F.col("loan_term")).alias("loan_term"),
    ).orderBy("region")


def performance_report(performance: DataFrame) -> DataFrame:
    return performance.select(
        *PERFORMANCE_KEYS,
        fmt.thousands(F.col("avg_return"), 2).alias("Average Return (USD)"),
        fmt.percent_2dp(F.col("high_risk_rate")).alias("Default Rate (%)"),
    ).orderBy(*PERFORMANCE_KEYS)


def purpose_trends_report(trends: DataFrame) -> DataFrame:
    return trends.orderBy("purpose", "issue_year")


# What orders the rows of each published mart.
MART_ORDER = {
    "approval_rate": APPROVAL_KEYS,
    "regional_loan_trends": ["region"],
    "loan_purpose_trends": ["purpose", "issue_year", "loan_count"],
    "performance_by_segment": PERFORMANCE_KEYS,
}


def marts_from_sums(
    approval: DataFrame, performance: DataFrame, regional: DataFrame, purpose_counts: DataFrame, lookups: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """The four published marts from sums per segment (:func:`segment_sums`),
    region (:func:`regional_stats`), purpose and year."""
    return {
        "approval_rate": approval_rate_report(approval_from_sums(approval)),
        "regional_loan_trends": regional_trends_report(regional.select("region", *_trend_columns())),
        "loan_purpose_trends": purpose_trends_report(
            purpose_trends_from_counts(purpose_counts, lookups["loan_purposes"], lookups["loan_count_yearwise"])
        ),
        "performance_by_segment": performance_report(performance_from_sums(performance)),
    }


def build_marts(cleaned: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four published marts from the cleaned datasets (keyed by raw
    dataset name), in report form. Both segment marts read the same sums per
    borrower, which are stored once."""
    loans = cleaned["loan_data"]
    shared_root(loans.sparkSession)
    borrowers = borrower_partials(loans).checkpoint()
    customers = cleaned["customers"]
    approval, performance = (segment_sums(borrowers, borrower_segments(customers, k), k) for k in (APPROVAL_KEYS, PERFORMANCE_KEYS))
    regional = regional_stats(cleaned["loan_with_region"], loans)
    return marts_from_sums(approval, performance, regional, purpose_year_counts(loans), cleaned)
