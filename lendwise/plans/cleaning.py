"""Cleaning jobs and the exports of cleaned data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.tokens import null_token_cells
from lendwise.operators import audits
from lendwise.operators.cleaning import CLEANERS, label_unknown
from lendwise.operators.versions import dedupe_rows, latest_versions, status_transitions
from lendwise.plans.common import cleaned, raw_tables
from lendwise.session import new_folder, shared_root
from lendwise.sources.csv import read_csv_text, write_csv
from lendwise.sources.deliveries import delivered_loans
from lendwise.sources.sinks import replace_table
from lendwise.sources.tables import CLEANED_NAMES, read_table


def null_token_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Raw loan records with null tokens turned into nulls."""
    return null_token_cells(read_table(spark, folder, "loan_data"))


def repair_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw borrower id with its repaired form."""
    return audits.repair_customer_ids(read_table(spark, folder, "customers"), read_table(spark, folder, "loan_data"))


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned(spark, folder, "customers")


def clean_loans(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned(spark, folder, "loan_data")


def clean_loan_with_region(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned(spark, folder, "loan_with_region")


def clean_state_region(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned(spark, folder, "state_with_region")


def dedupe_loan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw loan records without exact repeated rows."""
    return dedupe_rows(read_table(spark, folder, "loan_data"))


def latest_loans(spark: SparkSession, folder: str) -> DataFrame:
    """The current cleaned loan table: each loan's latest delivered version."""
    return latest_versions(cleaned(spark, folder, "loan_data"))


def loans_with_unknown_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned loans for display: missing rates and terms read Unknown."""
    return label_unknown(cleaned(spark, folder, "loan_data"))


def load_delivered_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the delivered loan files in one typed table, written
    and read back."""
    out = new_folder(spark, "delivered-loans")
    delivered_loans(read_table(spark, folder, "delivered_files")).write.parquet(out)
    return spark.read.parquet(out)


def loan_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How statuses change between consecutive deliveries of a loan."""
    return status_transitions(read_table(spark, folder, "loan_data"))


def csv_export_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned borrowers exported as CSV with a header, replacing the export of
    the run before, and read back as text."""
    out = f"{shared_root(spark)}/lendwise/exports/borrowers"
    write_csv(cleaned(spark, folder, "customers"), out)
    return read_csv_text(spark, out)


def replace_table_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned loans published twice as a named table and read back."""
    out = new_folder(spark, "tables")
    name = "clean_loans_" + out.rsplit("-", 1)[-1]
    for _ in range(2):
        replace_table(cleaned(spark, folder, "loan_data"), name, f"{out}/{name}")
    return spark.table(name)


def clean_raw_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Clean all six raw datasets, publish each as table ``cleaned_NAME`` and as
    a CSV export, and count the published rows. The tables' names lead to the
    newest version; files of earlier ones stay for whoever still reads them."""
    out = new_folder(spark, "cleaned")
    counts = None
    for raw_name, df in raw_tables(spark, folder).items():
        name = CLEANED_NAMES[raw_name]
        replace_table(CLEANERS[raw_name](df), f"cleaned_{name}", f"{out}/tables/{name}")
        written = spark.read.parquet(f"{out}/tables/{name}")
        write_csv(written, f"{out}/csv/{name}")
        count = written.groupBy().count().select(F.lit(name).alias("dataset_name"), F.col("count").alias("row_count"))
        counts = count if counts is None else counts.unionByName(count)
    return counts


# Expected results stated in SQL (DuckDB) over the raw tables, for the tests.

NULL_TOKENS_SQL = (
    "('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null')"
)


_DQ = '"'


def untoken_sql(col: str) -> str:
    return f"CASE WHEN {col} IN {NULL_TOKENS_SQL} THEN NULL ELSE {col} END"


def _is_literal(col: str) -> str:
    body = f"substr({col}, 3, length({col}) - 3)"
    rest = rf"regexp_replace({body}, '\\(x[0-9A-Fa-f]{{2}}|[\x01-\x77\x79-\x7f])', '', 'g')"
    return (
        f"coalesce(length({col}) >= 3 AND ("
        rf"(starts_with({col}, 'b''') AND ends_with({col}, '''') "
        rf"AND NOT regexp_matches({rest}, '[^\x01-\x09\x0b\x0c\x0e-\x26\x28-\x5b\x5d-\x7f]')) OR "
        rf"(starts_with({col}, 'b{_DQ}') AND ends_with({col}, '{_DQ}') "
        rf"AND NOT regexp_matches({rest}, '[^\x01-\x09\x0b\x0c\x0e-\x21\x23-\x5b\x5d-\x7f]'))), false)"
    )


def _hex_digit(ch: str) -> str:
    return f"(instr('0123456789abcdef', lower({ch})) - 1)"


def _clean_id(col: str) -> str:
    body = f"substr({col}, 3, length({col}) - 3)"
    code = (
        "CASE WHEN t[1:2] = '\\x' AND length(t) = 4 "
        f"THEN {_hex_digit('t[3:3]')} * 16 + {_hex_digit('t[4:4]')} "
        "WHEN regexp_full_match(t, '\\\\[0-7]{1,3}') THEN ("
        "CASE length(t) WHEN 2 THEN CAST(t[2:2] AS INT) "
        "WHEN 3 THEN CAST(t[2:2] AS INT) * 8 + CAST(t[3:3] AS INT) "
        "ELSE CAST(t[2:2] AS INT) * 64 + CAST(t[3:3] AS INT) * 8 + CAST(t[4:4] AS INT) END) % 256 "
        "ELSE -1 END"
    )
    piece = (
        f"CASE WHEN ({code}) BETWEEN 48 AND 57 OR ({code}) BETWEEN 65 AND 90 OR ({code}) BETWEEN 97 AND 122 "
        f"THEN chr(CAST({code} AS INTEGER)) WHEN ({code}) >= 0 OR length(t) = 2 THEN '' ELSE t END"
    )
    tokens = rf"regexp_extract_all({body}, '(?s)\\x[0-9A-Fa-f]{{2}}|\\[0-7]{{1,3}}|\\[\\''{_DQ}abfnrtv\n]|.')"
    letters = f"regexp_replace(array_to_string(list_transform({tokens}, lambda t: {piece}), ''), '[^A-Za-z0-9]', '', 'g')"
    return f"CASE WHEN {_is_literal(col)} THEN nullif({letters}, '') END"


def usable_id_sql(col: str) -> str:
    return f"({col} IS NOT NULL AND {col} NOT IN {NULL_TOKENS_SQL} AND {_is_literal(col)})"


DECIMAL_TEXT_SQL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _decimal(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{DECIMAL_TEXT_SQL}') THEN TRY_CAST({col} AS DOUBLE) END"


NULL_TOKEN_SCAN_SQL = f"""
SELECT loan_id, {untoken_sql('customer_id')} AS customer_id, {untoken_sql('loan_status')} AS loan_status,
  loan_amount, {untoken_sql('term')} AS term, {untoken_sql('int_rate')} AS int_rate,
  {untoken_sql('pymnt_plan')} AS pymnt_plan, {untoken_sql('purpose')} AS purpose, issue_year,
  {untoken_sql('issue_d')} AS issue_d, {untoken_sql('notes')} AS notes,
  {untoken_sql('source_file')} AS source_file, landed_at
FROM loan_data
"""

CLEAN_LOANS_SQL = f"""
SELECT loan_id, {_clean_id('customer_id')} AS customer_id, loan_status, loan_amount,
  TRY_CAST(nullif(regexp_extract(term, '[0-9]+'), '') AS DOUBLE) AS loan_term,
  {_decimal('int_rate')} AS interest_rate, pymnt_plan AS payment_plan, purpose, issue_year,
  source_file, landed_at
FROM ({NULL_TOKEN_SCAN_SQL}) t
WHERE loan_id IS NOT NULL AND {usable_id_sql('customer_id')}
"""

CLEAN_CUSTOMERS_SQL = f"""
SELECT {_clean_id('customer_id')} AS customer_id,
  {untoken_sql('emp_title')} AS employee_title,
  coalesce({untoken_sql('emp_length')}, 'Unknown') AS employment_length,
  {untoken_sql('home_ownership')} AS home_ownership,
  {untoken_sql('verification_status')} AS verification_status,
  {_decimal(untoken_sql('annual_inc'))} AS annual_income,
  annual_inc_joint AS annual_joint_income,
  {untoken_sql('addr_state')} AS state,
  avg_cur_bal AS average_current_balance,
  tot_cur_bal AS total_current_balance
FROM customers
WHERE {usable_id_sql('customer_id')}
"""

CLEAN_LOAN_WITH_REGION_SQL = f"""
SELECT loan_id, loan_amount, {untoken_sql('region')} AS region FROM loan_with_region
"""

CLEAN_STATE_REGION_SQL = f"""
SELECT {untoken_sql('state')} AS state, {untoken_sql('subregion')} AS sub_region, {untoken_sql('region')} AS region
FROM state_with_region
"""

CLEAN_LOAN_PURPOSES_SQL = f"SELECT {untoken_sql('purpose')} AS purpose FROM loan_purposes"

CLEAN_LOAN_COUNT_YEARWISE_SQL = "SELECT issue_year, loan_count FROM loan_count_yearwise"

REPAIR_CUSTOMER_IDS_SQL = f"""
SELECT raw_customer_id, {_clean_id('raw_customer_id')} AS clean_id, {_is_literal('raw_customer_id')} AS is_literal
FROM (SELECT customer_id AS raw_customer_id FROM customers UNION SELECT customer_id FROM loan_data) ids
WHERE raw_customer_id IS NOT NULL
"""

DEDUPE_LOAN_ROWS_SQL = "SELECT DISTINCT * FROM loan_data"

LATEST_LOANS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY landed_at DESC NULLS LAST,
    source_file DESC NULLS LAST, customer_id NULLS FIRST, loan_status NULLS FIRST, loan_amount NULLS FIRST,
    loan_term NULLS FIRST, interest_rate NULLS FIRST, payment_plan NULLS FIRST, purpose NULLS FIRST,
    issue_year NULLS FIRST) AS rn
  FROM ({CLEAN_LOANS_SQL}) c) r
WHERE rn = 1
"""

LOAN_STATUS_CHANGES_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM ({NULL_TOKEN_SCAN_SQL}) t WHERE loan_id IS NOT NULL),
p AS (
  SELECT lag(loan_status) OVER w AS from_status, loan_status AS to_status, row_number() OVER w AS rn
  FROM v WINDOW w AS (PARTITION BY loan_id ORDER BY landed_at, source_file, loan_status NULLS FIRST))
SELECT from_status, to_status, count(*) AS transitions FROM p WHERE rn > 1 GROUP BY ALL
"""

REPLACE_TABLE_ROUNDTRIP_SQL = CLEAN_LOANS_SQL

CLEAN_RAW_DATASETS_SQL = f"""
SELECT 'customer_data' AS dataset_name, (SELECT count(*) FROM ({CLEAN_CUSTOMERS_SQL}) c) AS row_count
UNION ALL SELECT 'loan_data', (SELECT count(*) FROM ({CLEAN_LOANS_SQL}) l)
UNION ALL SELECT 'loan_with_region', (SELECT count(*) FROM loan_with_region)
UNION ALL SELECT 'state_with_region', (SELECT count(*) FROM state_with_region)
UNION ALL SELECT 'loan_purposes', (SELECT count(*) FROM loan_purposes)
UNION ALL SELECT 'loan_count_yearwise', (SELECT count(*) FROM loan_count_yearwise)
"""

STREAM_QUARANTINE_BAD_LOANS_SQL = f"""
SELECT *, CASE WHEN loan_id IS NULL THEN 'missing_loan_id' ELSE 'bad_customer_id' END AS reason
FROM loan_data WHERE loan_id IS NULL OR NOT {usable_id_sql('customer_id')}
"""

STREAM_ACCUMULATED_UNIQUENESS_SQL = """
SELECT loan_id, count(*) AS row_count, count(DISTINCT source_file) AS file_count
FROM loan_data WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING count(*) > 1
"""
