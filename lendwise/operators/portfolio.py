"""How the loan book develops, and whether two extracts of it agree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from lendwise.functions.tokens import null_token_cells


def status_history(raw_loans: DataFrame) -> DataFrame:
    """Loans per status as known at the end of each calendar month (UTC).

    At a month's end each delivered loan counts once, under the status of its
    latest row so far: by landing time, then file, then status, null lowest.
    Returns month (its first day), loan_status, loans; months without a
    delivery repeat the month before.

    A loan keeps one row per month in which it was delivered, and adds one to
    a status when it enters and takes one away when it leaves. Everything
    after that works on changes per (month, status), not on loans.
    """
    micros_a_day = 86_400_000_000
    day = f"date_from_unix_date(int(floor(unix_micros(landed_at) / {micros_a_day})))"
    delivered = (
        null_token_cells(raw_loans)
        .where("loan_id IS NOT NULL AND landed_at IS NOT NULL")
        .withColumn("month", F.expr(f"trunc({day}, 'MONTH')"))
    )
    latest = (
        delivered.groupBy("loan_id", "month")
        .agg(F.max(F.struct("landed_at", "source_file", "loan_status")).alias("last"))
        .select("loan_id", "month", F.col("last.loan_status").alias("loan_status"))
    )
    of_loan = Window.partitionBy("loan_id").orderBy("month")
    moves = latest.select(
        "month",
        "loan_status",
        F.lag("loan_status").over(of_loan).alias("before"),
        (F.row_number().over(of_loan) > 1).alias("known"),
    ).selectExpr(
        "month",
        "inline(filter(array(struct(loan_status, 1L AS change), struct(before AS loan_status, -1L AS change)), "
        "x -> x.change = 1 OR known))",
    )
    changes = moves.groupBy("month", "loan_status").agg(F.sum("change").alias("change"))
    of_status = Window.partitionBy("loan_status").orderBy("month")
    last_month = delivered.agg(F.max("month")).scalar()
    return (
        changes.select(
            "month",
            "loan_status",
            F.sum("change").over(of_status).alias("loans"),
            F.lead("month").over(of_status).alias("next"),
        )
        .where("loans > 0")
        .withColumn("last_month", last_month)
        .selectExpr(
            "explode(sequence(month, coalesce(add_months(next, -1), last_month), INTERVAL 1 MONTH)) AS month",
            "loan_status",
            "loans",
        )
    )


def differing_amounts(loans: DataFrame, extract: DataFrame) -> DataFrame:
    """Loans that two tables (loan_id, loan_amount) do not agree on.

    ``problem`` is ``missing`` when only ``loans`` has the loan, ``unknown``
    when only ``extract`` has it, and ``amount`` when the distinct amounts
    differ. Rows are reduced to distinct amounts before they meet, so repeated
    rows of a loan cost nothing.
    """
    columns = ["loan_id", "loan_amount"]
    both = loans.select(*columns, F.lit(True).alias("ours")).unionByName(
        extract.select(*columns, F.lit(False).alias("ours"))
    )

    def amounts(ours: str):
        return F.array_sort(F.expr(f"collect_list(loan_amount) FILTER (WHERE {ours})"))

    return (
        both.where("loan_id IS NOT NULL")
        .groupBy(*columns)
        .agg(F.bool_or("ours").alias("in_loans"), F.bool_or(~F.col("ours")).alias("in_extract"))
        .groupBy("loan_id")
        .agg(
            F.bool_or("in_loans").alias("in_loans"),
            F.bool_or("in_extract").alias("in_extract"),
            amounts("in_loans").alias("loan_amounts"),
            amounts("in_extract").alias("extract_amounts"),
        )
        .withColumn(
            "problem",
            F.when(~F.col("in_extract"), "missing")
            .when(~F.col("in_loans"), "unknown")
            .when(F.col("loan_amounts") != F.col("extract_amounts"), "amount"),
        )
        .where("problem IS NOT NULL")
        .select("loan_id", "problem", "loan_amounts", "extract_amounts")
    )
