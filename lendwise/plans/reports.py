"""Reporting jobs: derived loan columns and the lending marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.operators import marts
from lendwise.operators.cleaning import clean_all
from lendwise.operators.survival import default_timing
from lendwise.plans.common import cleaned, raw_tables
from lendwise.session import new_folder, shared_root
from lendwise.sources.csv import read_csv_text, write_csv_file
from lendwise.sources.sinks import replace_table
from lendwise.sources.tables import read_table
from lendwise.plans.cleaning import (
    CLEAN_CUSTOMERS_SQL,
    CLEAN_LOAN_COUNT_YEARWISE_SQL,
    CLEAN_LOAN_PURPOSES_SQL,
    CLEAN_LOAN_WITH_REGION_SQL,
    CLEAN_LOANS_SQL,
    CLEAN_STATE_REGION_SQL,
)


def classify_loans(spark: SparkSession, folder: str) -> DataFrame:
    return marts.classify_loans(cleaned(spark, folder, "loan_data"))


def loans_with_customers(spark: SparkSession, folder: str) -> DataFrame:
    return marts.loans_with_customers(cleaned(spark, folder, "loan_data"), cleaned(spark, folder, "customers"))


def approval_rate_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return marts.approval_rate_by_segment(cleaned(spark, folder, "loan_data"), cleaned(spark, folder, "customers"))


def performance_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return marts.performance_by_segment(cleaned(spark, folder, "loan_data"), cleaned(spark, folder, "customers"))


def regional_loan_trends(spark: SparkSession, folder: str) -> DataFrame:
    return marts.regional_loan_trends(cleaned(spark, folder, "loan_with_region"), cleaned(spark, folder, "loan_data"))


def regional_loan_trends_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    return marts.regional_loan_trends_fan_out(
        cleaned(spark, folder, "loan_with_region"),
        cleaned(spark, folder, "loan_data"),
        cleaned(spark, folder, "state_with_region"),
    )


def regional_trends_by_subregion(spark: SparkSession, folder: str) -> DataFrame:
    return marts.regional_trends_by_subregion(
        cleaned(spark, folder, "loan_with_region"),
        cleaned(spark, folder, "loan_data"),
        cleaned(spark, folder, "state_with_region"),
    )


def regional_trends_report(spark: SparkSession, folder: str) -> DataFrame:
    return marts.regional_trends_report(regional_loan_trends(spark, folder))


def regional_trends_report_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    return marts.regional_trends_report(regional_loan_trends_fan_out(spark, folder))


def loan_purpose_trends(spark: SparkSession, folder: str) -> DataFrame:
    return marts.loan_purpose_trends(
        cleaned(spark, folder, "loan_data"),
        cleaned(spark, folder, "loan_purposes"),
        cleaned(spark, folder, "loan_count_yearwise"),
    )


def default_rate_by_purpose_year(spark: SparkSession, folder: str) -> DataFrame:
    return marts.default_rate_by_purpose_year(cleaned(spark, folder, "loan_data"))


def approval_rate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The published approval mart: segment, mean amount, approval share as
    a whole percent and mean amount as currency."""
    return marts.approval_rate_report(approval_rate_by_segment(spark, folder))


def performance_report(spark: SparkSession, folder: str) -> DataFrame:
    """The published performance mart: mean return with separators and the
    high-risk share as a two-decimal percent."""
    return marts.performance_report(performance_by_segment(spark, folder))


def publish_marts_to(spark: SparkSession, cleaned_tables: dict, out: str) -> DataFrame:
    """Replace the four mart tables under ``out``; return their row counts."""
    counts = None
    for name, mart in marts.build_marts(cleaned_tables).items():
        replace_table(mart, name, f"{out}/{name}")
        n = spark.table(name).groupBy().count().select(F.lit(name).alias("mart_name"), F.col("count").alias("row_count"))
        counts = n if counts is None else counts.unionByName(n)
    return counts


def publish_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the four reporting marts from the cleaned datasets and publish
    them, replacing earlier versions."""
    return publish_marts_to(spark, clean_all(raw_tables(spark, folder)), new_folder(spark, "marts"))


def export_marts_for_dashboards(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the four marts as one CSV file each, replacing those of the run
    before, and return the files' cells: mart_name, row_no, column_name and the
    value as text or, in number columns, as a number."""
    out = out or f"{shared_root(spark)}/lendwise/exports/marts"
    cells = None
    for name, mart in marts.build_marts(clean_all(raw_tables(spark, folder))).items():
        write_csv_file(mart, f"{out}/{name}", marts.MART_ORDER[name])
        # One file with quoted line breaks is one partition, read in order.
        records = read_csv_text(spark, f"{out}/{name}").withColumn("row_no", F.monotonically_increasing_id() + 1)
        values = []
        for column, kind in mart.dtypes:
            text, number = F.col(f"`{column}`"), F.lit(None)
            if kind != "string":
                text, number = F.lit(None), text
            values.append(F.struct(F.lit(column).alias("column_name"), text.cast("string").alias("text_value"), number.cast("double").alias("number_value")))
        some = records.select(F.lit(name).alias("mart_name"), "row_no", F.inline(F.array(*values)))
        cells = some if cells is None else cells.unionByName(some)
    return cells


def default_timing_by_issue_year(spark: SparkSession, folder: str) -> DataFrame:
    """How soon loans in good standing default, per issue year."""
    return default_timing(read_table(spark, folder, "loan_data"))


# Expected results stated in SQL (DuckDB) over the raw tables, for the tests.

DEFAULT_TIMING_BY_ISSUE_YEAR_SQL = """
WITH l AS (SELECT loan_id, issue_year, landed_at, date_part('year', landed_at) * 12 + date_part('month', landed_at) AS m,
    coalesce(loan_status IN ('Default', 'Charged Off'), false) AS bad FROM loan_data),
e AS (SELECT loan_id, min(issue_year) AS issue_year, min(m) AS first, min(m) FILTER (bad) AS until,
    min(landed_at) FILTER (bad) = min(landed_at) AS at_once FROM l WHERE loan_id IS NOT NULL GROUP BY loan_id),
w AS (SELECT issue_year, coalesce(until, (SELECT max(m) FROM l)) - first AS months, until IS NOT NULL AS bad
    FROM e WHERE issue_year IS NOT NULL AND at_once IS NOT TRUE),
d AS (SELECT issue_year, months, count(*) AS defaults FROM w WHERE bad GROUP BY ALL),
r AS (SELECT d.*, (SELECT count(*) FROM w WHERE w.issue_year = d.issue_year AND w.months >= d.months) AS at_risk FROM d)
SELECT issue_year, CAST(months AS BIGINT) AS months, at_risk, defaults,
  product(1 - defaults / at_risk) OVER (PARTITION BY issue_year ORDER BY months) AS share_good
FROM r
"""



_APPROVED = "('Fully Paid', 'Current')"
_HIGH = "('Default', 'Charged Off', 'Late (16-30 days)', 'Late (31-120 days)')"

CLASSIFY_LOANS_SQL = f"""
SELECT loan_id, customer_id, loan_status, loan_amount, interest_rate,
  CASE WHEN loan_status IN {_APPROVED} THEN 'Approved'
       WHEN loan_status IN ('Default', 'Charged Off') THEN 'Defaulted'
       WHEN loan_status IN ('Late (16-30 days)', 'Late (31-120 days)') THEN 'Late'
       ELSE 'Other' END AS loan_approval,
  CASE WHEN loan_status IN {_APPROVED} THEN 'Low' WHEN loan_status IN {_HIGH} THEN 'High' END AS risk,
  loan_amount * (1 + interest_rate) AS loan_return
FROM ({CLEAN_LOANS_SQL}) l
"""

LOANS_WITH_CUSTOMERS_SQL = f"""
SELECT l.*, c.employee_title, c.employment_length, c.home_ownership, c.verification_status,
  c.annual_income, c.annual_joint_income, c.state, c.average_current_balance, c.total_current_balance
FROM ({CLEAN_LOANS_SQL}) l LEFT JOIN ({CLEAN_CUSTOMERS_SQL}) c ON l.customer_id = c.customer_id
"""

APPROVAL_RATE_BY_SEGMENT_SQL = f"""
SELECT home_ownership, employment_length, verification_status,
  avg(CASE WHEN loan_status IN {_APPROVED} THEN 1.0 ELSE 0.0 END) AS approval_rate,
  avg(loan_amount) AS loan_amount
FROM ({LOANS_WITH_CUSTOMERS_SQL}) j
WHERE home_ownership IS NOT NULL AND employment_length IS NOT NULL AND verification_status IS NOT NULL
GROUP BY ALL
"""

PERFORMANCE_BY_SEGMENT_SQL = f"""
SELECT c.home_ownership, c.verification_status,
  avg(l.loan_amount * (1 + l.interest_rate)) AS avg_return,
  avg(CASE WHEN l.loan_status IN {_HIGH} THEN 1.0 ELSE 0.0 END) AS high_risk_rate
FROM ({CLEAN_LOANS_SQL}) l JOIN ({CLEAN_CUSTOMERS_SQL}) c ON l.customer_id = c.customer_id
WHERE c.home_ownership IS NOT NULL AND c.verification_status IS NOT NULL
GROUP BY ALL
"""

_REGIONAL_ROWS_SQL = f"""
SELECT r.region, r.loan_amount, l.interest_rate, l.loan_term
FROM ({CLEAN_LOAN_WITH_REGION_SQL}) r LEFT JOIN ({CLEAN_LOANS_SQL}) l ON r.loan_id = l.loan_id
WHERE r.region IS NOT NULL
"""

REGIONAL_LOAN_TRENDS_SQL = f"""
SELECT region, coalesce(sum(loan_amount), 0) AS loan_amount, avg(interest_rate) AS interest_rate,
  avg(loan_term) AS loan_term
FROM ({_REGIONAL_ROWS_SQL}) x GROUP BY region
"""

REGIONAL_LOAN_TRENDS_FAN_OUT_SQL = f"""
SELECT x.region, coalesce(sum(x.loan_amount), 0) AS loan_amount, avg(x.interest_rate) AS interest_rate,
  avg(x.loan_term) AS loan_term
FROM ({_REGIONAL_ROWS_SQL}) x LEFT JOIN ({CLEAN_STATE_REGION_SQL}) s ON x.region = s.region
GROUP BY x.region
"""

REGIONAL_TRENDS_BY_SUBREGION_SQL = f"""
WITH t AS ({REGIONAL_LOAN_TRENDS_SQL}),
s AS (SELECT region, sub_region, count(*) AS n FROM ({CLEAN_STATE_REGION_SQL}) st
      WHERE region IS NOT NULL AND sub_region IS NOT NULL GROUP BY ALL)
SELECT t.region, s.sub_region, t.loan_amount * s.n AS loan_amount, t.interest_rate, t.loan_term
FROM t JOIN s ON t.region = s.region
"""


def _report_sql(trends_sql: str) -> str:
    return f"""
SELECT region,
  CASE WHEN loan_amount IS NULL THEN 'Unknown' ELSE format('{{:,.0f}}', loan_amount) END AS loan_amount,
  CASE WHEN interest_rate IS NULL THEN 'Unknown' ELSE format('{{:.2f}}%', interest_rate * 100) END AS interest_rate,
  CASE WHEN loan_term IS NULL THEN 'Unknown' ELSE format('{{:02d}}', CAST(round_even(loan_term, 0) AS BIGINT)) END AS loan_term
FROM ({trends_sql}) t
ORDER BY region
"""


REGIONAL_TRENDS_REPORT_SQL = _report_sql(REGIONAL_LOAN_TRENDS_SQL)
REGIONAL_TRENDS_REPORT_FAN_OUT_SQL = _report_sql(REGIONAL_LOAN_TRENDS_FAN_OUT_SQL)

LOAN_PURPOSE_TRENDS_SQL = f"""
SELECT l.purpose, l.issue_year, count(*) AS loan_count_by_purpose, y.loan_count
FROM ({CLEAN_LOANS_SQL}) l
LEFT JOIN ({CLEAN_LOAN_PURPOSES_SQL}) p ON l.purpose = p.purpose
LEFT JOIN ({CLEAN_LOAN_COUNT_YEARWISE_SQL}) y ON l.issue_year = y.issue_year
WHERE l.purpose IS NOT NULL AND l.issue_year IS NOT NULL
GROUP BY l.purpose, l.issue_year, y.loan_count
"""

DEFAULT_RATE_BY_PURPOSE_YEAR_SQL = f"""
SELECT purpose, issue_year, count(*) AS loans,
  avg(CASE WHEN loan_status IN {_APPROVED} THEN 1.0 ELSE 0.0 END) AS approval_rate,
  avg(CASE WHEN loan_status IN {_HIGH} THEN 1.0 ELSE 0.0 END) AS high_risk_rate
FROM ({CLEAN_LOANS_SQL}) l
WHERE purpose IS NOT NULL AND issue_year IS NOT NULL
GROUP BY ALL
"""

PUBLISH_MARTS_SQL = f"""
SELECT 'approval_rate' AS mart_name, (SELECT count(*) FROM ({APPROVAL_RATE_BY_SEGMENT_SQL}) a) AS row_count
UNION ALL SELECT 'regional_loan_trends', (SELECT count(*) FROM ({REGIONAL_LOAN_TRENDS_SQL}) r)
UNION ALL SELECT 'loan_purpose_trends', (SELECT count(*) FROM ({LOAN_PURPOSE_TRENDS_SQL}) p)
UNION ALL SELECT 'performance_by_segment', (SELECT count(*) FROM ({PERFORMANCE_BY_SEGMENT_SQL}) s)
"""
