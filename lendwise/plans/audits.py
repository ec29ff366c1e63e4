"""Audit jobs over landing files, ids, lookups and parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwise.operators import approximate, audits, portfolio
from lendwise.operators.cleaning import clean_customers
from lendwise.plans.common import cleaned
from lendwise.sources.tables import read_table
from lendwise.plans.cleaning import (
    CLEAN_CUSTOMERS_SQL,
    CLEAN_LOAN_COUNT_YEARWISE_SQL,
    CLEAN_LOAN_PURPOSES_SQL,
    CLEAN_LOANS_SQL,
    DECIMAL_TEXT_SQL,
    NULL_TOKENS_SQL,
    usable_id_sql,
)


def file_arrival_summary(spark: SparkSession, folder: str) -> DataFrame:
    return audits.file_arrival_summary(read_table(spark, folder, "loan_data"))


def yearly_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return audits.yearly_count_reconciliation(cleaned(spark, folder, "loan_data"), cleaned(spark, folder, "loan_count_yearwise"))


def customer_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return audits.customer_id_collisions(read_table(spark, folder, "customers"), clean_customers)


def orphan_loans(spark: SparkSession, folder: str) -> DataFrame:
    return audits.orphan_loans(cleaned(spark, folder, "loan_data"), cleaned(spark, folder, "customers"))


def portfolio_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Loans per status as known at the end of each month."""
    return portfolio.status_history(read_table(spark, folder, "loan_data"))


def reconcile_regional_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Loans that the regional extract lacks, adds or gives other amounts."""
    return portfolio.differing_amounts(read_table(spark, folder, "loan_data"), read_table(spark, folder, "loan_with_region"))


def hot_borrower_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return audits.hot_borrowers(cleaned(spark, folder, "loan_data"), top=10)


def purpose_lookup_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return audits.purpose_lookup_coverage(cleaned(spark, folder, "loan_data"), cleaned(spark, folder, "loan_purposes"))


def state_lookup_integrity(spark: SparkSession, folder: str) -> DataFrame:
    return audits.state_lookup_integrity(read_table(spark, folder, "state_with_region"))


def unparsable_numeric_values(spark: SparkSession, folder: str) -> DataFrame:
    return audits.unparsable_numeric_values(read_table(spark, folder, "customers"), read_table(spark, folder, "loan_data"))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.amount_quantiles(cleaned(spark, folder, "loan_data"))


def approx_frequent_borrowers(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.frequent_borrowers(cleaned(spark, folder, "loan_data"))


# Expected results stated in SQL (DuckDB) over the raw tables, for the tests.


FILE_ARRIVAL_SUMMARY_SQL = f"""
SELECT source_file, max(landed_at) AS landed_at, count(*) AS row_count, count(DISTINCT loan_id) AS loans,
  min(issue_year) AS min_issue_year, max(issue_year) AS max_issue_year,
  count(*) FILTER (WHERE loan_id IS NULL OR NOT {usable_id_sql('customer_id')}) AS bad_rows
FROM loan_data GROUP BY source_file
"""

YEARLY_COUNT_RECONCILIATION_SQL = f"""
WITH o AS (SELECT issue_year, count(DISTINCT loan_id) AS loans FROM ({CLEAN_LOANS_SQL}) l
           WHERE issue_year IS NOT NULL GROUP BY 1),
t AS (SELECT issue_year, CAST(sum(loan_count) AS BIGINT) AS reported FROM ({CLEAN_LOAN_COUNT_YEARWISE_SQL}) y
      WHERE issue_year IS NOT NULL GROUP BY 1)
SELECT coalesce(o.issue_year, t.issue_year) AS issue_year, coalesce(o.loans, 0) AS loans, t.reported,
  coalesce(o.loans, 0) - t.reported AS difference
FROM o FULL OUTER JOIN t ON o.issue_year = t.issue_year
"""

ORPHAN_LOANS_SQL = f"""
SELECT loan_id, customer_id, source_file FROM ({CLEAN_LOANS_SQL}) l
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM ({CLEAN_CUSTOMERS_SQL}) c WHERE customer_id IS NOT NULL)
"""

HOT_BORROWER_CONCENTRATION_SQL = f"""
WITH l AS (SELECT * FROM ({CLEAN_LOANS_SQL}) x WHERE customer_id IS NOT NULL),
per AS (SELECT customer_id, count(*) AS loan_rows, coalesce(sum(loan_amount), 0.0) AS total_amount FROM l GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY loan_rows DESC, customer_id) AS INTEGER) AS rank_no, customer_id, loan_rows,
  loan_rows / (SELECT count(*) FROM l) AS share, total_amount
FROM per ORDER BY loan_rows DESC, customer_id LIMIT 10
"""

PURPOSE_LOOKUP_COVERAGE_SQL = f"""
SELECT purpose, count(*) AS row_count,
  purpose IN (SELECT purpose FROM ({CLEAN_LOAN_PURPOSES_SQL}) p WHERE purpose IS NOT NULL) AS listed
FROM ({CLEAN_LOANS_SQL}) l WHERE purpose IS NOT NULL GROUP BY purpose
"""

STATE_LOOKUP_INTEGRITY_SQL = """
SELECT state, count(*) AS occurrences, count(DISTINCT region) AS regions
FROM state_with_region GROUP BY state HAVING count(*) > 1 OR count(DISTINCT region) > 1
"""

UNPARSABLE_NUMERIC_VALUES_SQL = f"""
SELECT dataset_name, column_name, raw_value, count(*) AS row_count FROM (
  SELECT 'customers' AS dataset_name, 'annual_inc' AS column_name, annual_inc AS raw_value FROM customers
  WHERE annual_inc IS NOT NULL AND annual_inc NOT IN {NULL_TOKENS_SQL} AND NOT regexp_full_match(annual_inc, '{DECIMAL_TEXT_SQL}')
  UNION ALL
  SELECT 'loan_data', 'int_rate', int_rate FROM loan_data
  WHERE int_rate IS NOT NULL AND int_rate NOT IN {NULL_TOKENS_SQL} AND NOT regexp_full_match(int_rate, '{DECIMAL_TEXT_SQL}')
  UNION ALL
  SELECT 'loan_data', 'term', term FROM loan_data
  WHERE term IS NOT NULL AND term NOT IN {NULL_TOKENS_SQL} AND NOT regexp_matches(term, '[0-9]')
) x GROUP BY ALL
"""

CUSTOMER_ID_COLLISIONS_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_CUSTOMERS_SQL.replace("SELECT ", "SELECT customer_id AS raw_id, ", 1)}) x
           WHERE customer_id IS NOT NULL)
SELECT customer_id, count(*) AS row_count, count(DISTINCT raw_id) AS raw_variants,
  count(DISTINCT (employee_title, employment_length, home_ownership, verification_status, annual_income,
    annual_joint_income, state, average_current_balance, total_current_balance)) > 1 AS conflicting
FROM c GROUP BY customer_id HAVING count(*) > 1
"""
