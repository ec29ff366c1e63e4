"""Integrity audits over raw and cleaned records.

Each audit is a grouped aggregate or an anti/semi join; none brings rows
to the driver. Totals needed as denominators are scalar subqueries, which
Spark runs as a separate one-row job instead of a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.ids import is_bytes_literal, repair_id
from lendwise.functions.numbers import DECIMAL_TEXT, FIRST_DIGITS, ratio
from lendwise.functions.tokens import without_token
from lendwise.operators.cleaning import CUSTOMER_COLUMNS, unusable_loan_reason


def repair_customer_ids(customers: DataFrame, loans: DataFrame) -> DataFrame:
    """Each distinct raw borrower id of both tables with its clean id."""
    raw = (
        customers.select(F.col("customer_id").alias("raw_customer_id"))
        .unionByName(loans.select(F.col("customer_id").alias("raw_customer_id")))
        .where(F.col("raw_customer_id").isNotNull())
        .distinct()
    )
    c = F.col("raw_customer_id")
    return raw.select(c, repair_id(c).alias("clean_id"), is_bytes_literal(c).alias("is_literal"))


def customer_id_collisions(raw_customers: DataFrame, clean_customers_fn) -> DataFrame:
    """Clean borrower ids held by more than one borrower row: how many rows,
    how many distinct raw spellings, and whether the rows disagree in any
    other cleaned column (nulls counting as equal).

    ``clean_customers_fn`` is the cleaner; it is applied to the raw rows with
    the raw id kept alongside.
    """
    tagged = raw_customers.withColumn("__raw_id", F.col("customer_id"))
    cleaned = clean_customers_fn(tagged).where(F.col("customer_id").isNotNull())
    others = [c for c in CUSTOMER_COLUMNS if c != "customer_id" and c in cleaned.columns]
    # Two steps, first per (id, raw spelling) and then per id, so an id held
    # by very many rows spreads over many tasks; min, max and counts merge.
    first = []
    for i, c in enumerate(others):
        col = F.col(c)
        first += [F.min(col).alias(f"lo{i}"), F.max(col).alias(f"hi{i}"), F.count(col).alias(f"n{i}")]
    per_spelling = cleaned.groupBy("customer_id", "__raw_id").agg(F.count(F.lit(1)).alias("rows"), *first)
    second = [F.sum("rows").alias("row_count"), F.count(F.lit(1)).alias("raw_variants")]
    for i, _ in enumerate(others):
        second += [F.min(f"lo{i}").alias(f"lo{i}"), F.max(f"hi{i}").alias(f"hi{i}"), F.sum(f"n{i}").alias(f"n{i}")]
    differs = []
    for i, _ in enumerate(others):
        differs.append(
            (~F.col(f"lo{i}").eqNullSafe(F.col(f"hi{i}")))
            | ((F.col(f"n{i}") > 0) & (F.col(f"n{i}") < F.col("row_count")))
        )
    conflicting = F.lit(False)
    for d in differs:
        conflicting = conflicting | d
    return (
        per_spelling.groupBy("customer_id")
        .agg(*second)
        .where(F.col("row_count") > 1)
        .select("customer_id", "row_count", "raw_variants", conflicting.alias("conflicting"))
    )


def orphan_loans(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Cleaned loan rows whose non-null borrower id has no borrower row."""
    known = customers.where(F.col("customer_id").isNotNull()).select("customer_id")
    return (
        loans.where(F.col("customer_id").isNotNull())
        .join(known, "customer_id", "left_anti")
        .select("loan_id", "customer_id", "source_file")
    )


def hot_borrowers(loans: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` borrowers by loan rows, with their share of all rows and
    the amount lent. Ties go to the smaller id."""
    rows = loans.where(F.col("customer_id").isNotNull())
    total = rows.select(F.count(F.lit(1))).scalar()
    per = rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("loan_rows"),
        F.coalesce(F.sum("loan_amount"), F.lit(0.0)).alias("total_amount"),
    )
    # orderBy + limit plans a per-partition top-k; only `top` rows per
    # partition reach the final ranking.
    best = per.orderBy(F.col("loan_rows").desc(), F.col("customer_id").asc()).limit(top)
    from pyspark.sql import Window

    rank = F.row_number().over(Window.orderBy(F.col("loan_rows").desc(), F.col("customer_id").asc()))
    return best.select(
        rank.cast("int").alias("rank_no"),
        "customer_id",
        "loan_rows",
        ratio(F.col("loan_rows"), total).alias("share"),
        "total_amount",
    )


def purpose_lookup_coverage(loans: DataFrame, purposes: DataFrame) -> DataFrame:
    """Each loan purpose, its loan rows, and whether the lookup lists it."""
    listed = purposes.where(F.col("purpose").isNotNull()).select("purpose").distinct().withColumn("listed", F.lit(True))
    counts = loans.where(F.col("purpose").isNotNull()).groupBy("purpose").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.join(listed, "purpose", "left").select(
        "purpose", "row_count", F.coalesce(F.col("listed"), F.lit(False)).alias("listed")
    )


def state_lookup_integrity(states: DataFrame) -> DataFrame:
    """States listed more than once or under several regions."""
    return (
        states.groupBy("state")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("region").alias("regions"))
        .where((F.col("occurrences") > 1) | (F.col("regions") > 1))
    )


def unparsable_numeric_values(customers: DataFrame, loans: DataFrame) -> DataFrame:
    """Raw texts that cleaning cannot turn into numbers, with frequencies:
    income and rate need plain numeric text, term a run of digits."""

    def failing(df, dataset, column, ok):
        v = without_token(F.col(column).cast("string"))
        return df.select(
            F.lit(dataset).alias("dataset_name"), F.lit(column).alias("column_name"), v.alias("raw_value")
        ).where(F.col("raw_value").isNotNull() & ~ok(F.col("raw_value")))

    parts = [
        failing(customers, "customers", "annual_inc", lambda v: v.rlike(DECIMAL_TEXT)),
        failing(loans, "loan_data", "int_rate", lambda v: v.rlike(DECIMAL_TEXT)),
        failing(loans, "loan_data", "term", lambda v: v.rlike(FIRST_DIGITS)),
    ]
    return (
        parts[0]
        .unionByName(parts[1])
        .unionByName(parts[2])
        .groupBy("dataset_name", "column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def yearly_count_reconciliation(loans: DataFrame, yearly: DataFrame) -> DataFrame:
    """Distinct loans per issue year beside the outside yearly totals."""
    # Distinct loans per year in two steps: (year, loan) first, so a year
    # holding many loans spreads over many tasks.
    ours = (
        loans.where(F.col("issue_year").isNotNull() & F.col("loan_id").isNotNull())
        .select("issue_year", "loan_id")
        .distinct()
        .groupBy("issue_year")
        .agg(F.count(F.lit(1)).alias("loans"))
    )
    theirs = (
        yearly.where(F.col("issue_year").isNotNull())
        .groupBy("issue_year")
        .agg(F.sum("loan_count").alias("reported"))
    )
    joined = ours.join(theirs, "issue_year", "full_outer")
    return joined.select(
        "issue_year",
        F.coalesce(F.col("loans"), F.lit(0)).alias("loans"),
        F.col("reported").cast("long").alias("reported"),
        (F.coalesce(F.col("loans"), F.lit(0)) - F.col("reported")).cast("long").alias("difference"),
    )


def file_arrival_summary(raw_loans: DataFrame) -> DataFrame:
    """Per landing file: when it landed, its rows and loans, the issue-year
    span, and the rows cleaning cannot use.

    Counted in two steps, first per (file, loan) and then per file, so a
    file holding a large share of all rows spreads its distinct loans over
    many tasks instead of one.
    """
    bad = unusable_loan_reason(F.col("loan_id"), F.col("customer_id")).isNotNull()
    per_loan = raw_loans.groupBy("source_file", "loan_id").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.min("issue_year").alias("lo"),
        F.max("issue_year").alias("hi"),
        F.count_if(bad).alias("bad"),
    )
    return per_loan.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.sum("rows").alias("row_count"),
        F.count("loan_id").alias("loans"),
        F.min("lo").alias("min_issue_year"),
        F.max("hi").alias("max_issue_year"),
        F.sum("bad").alias("bad_rows"),
    )
