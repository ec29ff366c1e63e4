"""Validation jobs: single-column checks and runs of the stored suite."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.patterns import DEFAULT_TEXT_PATTERN
from lendwise.operators.validation import (
    BETWEEN,
    MATCH,
    NOT_NULL,
    UNIQUE,
    Rule,
    collect_rules,
    summarize,
    validate_tables,
)
from lendwise.plans.catalog import PROFILE_SQL, RAW_SCHEMAS
from lendwise.plans.cleaning import NULL_TOKENS_SQL, untoken_sql
from lendwise.plans.common import raw_tables, types_for_rules
from lendwise.session import new_folder, shared_root
from lendwise.sources.sinks import append_history, read_history, write_parquet
from lendwise.sources.tables import RAW_DATASETS, read_table

CHECK_COLUMNS = ["element_count", "missing_count", "unexpected_count", "unexpected_percent", "success"]


def check_column(df: DataFrame, dataset_name: str, rule: Rule) -> DataFrame:
    """One rule on one column."""
    tables = {dataset_name: df}
    return validate_tables(tables, [rule], types_for_rules(tables, [rule])).select(*CHECK_COLUMNS)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Do all raw borrower records carry an id?"""
    return check_column(read_table(spark, folder, "customers"), "customers", Rule("customers", "customer_id", NOT_NULL))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Are raw loan numbers unique (every row of a repeated value counts)?"""
    return check_column(read_table(spark, folder, "loan_data"), "loan_data", Rule("loan_data", "loan_id", UNIQUE))


def check_range(spark: SparkSession, folder: str) -> DataFrame:
    """Do raw loan amounts lie between 1,000 and 40,000 inclusive?"""
    rule = Rule("loan_data", "loan_amount", BETWEEN, min=1000.0, max=40000.0)
    return check_column(read_table(spark, folder, "loan_data"), "loan_data", rule)


def check_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Do raw loan statuses match the default text pattern?"""
    rule = Rule("loan_data", "loan_status", MATCH, regex=DEFAULT_TEXT_PATTERN)
    return check_column(read_table(spark, folder, "loan_data"), "loan_data", rule)


def suite_results(spark: SparkSession, folder: str, rules_folder: str | None = None, profile: DataFrame | None = None) -> DataFrame:
    """Results of the stored suite on the whole raw datasets."""
    tables = raw_tables(spark, folder)
    rules = collect_rules(read_table(spark, rules_folder or folder, "quality_rules"), RAW_DATASETS)
    return validate_tables(tables, rules, types_for_rules(tables, rules, profile))


def validate_raw_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Check the six raw datasets against the stored suite and add the results
    to the history that all runs share, under dataset name and run id, with
    the per-dataset summary beside them. Returns this run's results."""
    out = f"{shared_root(spark)}/lendwise/validation"
    results = suite_results(spark, folder)
    run_id = f"run_{uuid.uuid4().hex[:12]}"
    append_history(results, f"{out}/results", run_id)
    history = read_history(spark, f"{out}/results").where(F.col("run_id") == run_id)
    write_parquet(summarize(history), f"{out}/summary/run_id={run_id}")
    return history.select(
        "dataset_name",
        "column_name",
        "rule",
        "success",
        "element_count",
        "missing_count",
        "unexpected_count",
        "unexpected_percent",
        "sample",
        "error",
    )


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rules evaluated, passed and failed per raw dataset."""
    return summarize(suite_results(spark, folder))


def write_validation_history(spark: SparkSession, folder: str) -> DataFrame:
    """Two runs on unchanged data kept side by side under their run ids."""
    out = new_folder(spark, "validation-history")
    for run_id in ("run_1", "run_2"):
        append_history(suite_results(spark, folder), out, run_id)
    return read_history(spark, out).select(
        "run_id", "dataset_name", "column_name", "rule", "success", "unexpected_count"
    )


# Expected results stated in SQL (DuckDB) over the raw tables, for the tests.

CHECK_NOT_NULL_SQL = f"""
SELECT count(*) AS element_count,
  count(*) FILTER (WHERE customer_id IS NULL OR customer_id IN {NULL_TOKENS_SQL}) AS missing_count,
  count(*) FILTER (WHERE customer_id IS NULL OR customer_id IN {NULL_TOKENS_SQL}) AS unexpected_count,
  100.0 * count(*) FILTER (WHERE customer_id IS NULL OR customer_id IN {NULL_TOKENS_SQL}) / nullif(count(*), 0)
    AS unexpected_percent,
  count(*) FILTER (WHERE customer_id IS NULL OR customer_id IN {NULL_TOKENS_SQL}) = 0 AS success
FROM customers
"""

CHECK_UNIQUE_SQL = """
WITH d AS (SELECT loan_id, count(*) AS c FROM loan_data WHERE loan_id IS NOT NULL GROUP BY 1),
u AS (SELECT coalesce(sum(c) FILTER (WHERE c > 1), 0) AS dup FROM d),
t AS (SELECT count(*) AS n, count(*) FILTER (WHERE loan_id IS NULL) AS m FROM loan_data)
SELECT n AS element_count, m AS missing_count, CAST(dup AS BIGINT) AS unexpected_count,
  100.0 * dup / nullif(n - m, 0) AS unexpected_percent, dup = 0 AS success
FROM t, u
"""

CHECK_RANGE_SQL = """
WITH t AS (SELECT count(*) AS n, count(*) FILTER (WHERE loan_amount IS NULL) AS m,
  count(*) FILTER (WHERE loan_amount < 1000 OR loan_amount > 40000) AS u FROM loan_data)
SELECT n AS element_count, m AS missing_count, u AS unexpected_count,
  100.0 * u / nullif(n - m, 0) AS unexpected_percent, u = 0 AS success FROM t
"""

CHECK_PATTERN_SQL = f"""
WITH v AS (SELECT {untoken_sql('loan_status')} AS s FROM loan_data),
t AS (SELECT count(*) AS n, count(*) FILTER (WHERE s IS NULL) AS m,
  count(*) FILTER (WHERE s IS NOT NULL AND NOT regexp_full_match(s,
    '[A-Za-z0-9_\\s\\x0b\\x1c-\\x1f\\x{{85}}\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}]*'))
    AS u FROM v)
SELECT n AS element_count, m AS missing_count, u AS unexpected_count,
  100.0 * u / nullif(n - m, 0) AS unexpected_percent, u = 0 AS success FROM t
"""


def _cells_sql() -> str:
    """Every raw cell as (dataset, column, row, text, stored-as-text)."""
    parts = []
    for table, columns in RAW_SCHEMAS.items():
        values = ", ".join(
            (f"{untoken_sql(c)} AS {c}" if kind == "string" else f"CAST({c} AS VARCHAR) AS {c}") for c, kind in columns
        )
        names = ", ".join(c for c, _ in columns)
        parts.append(
            f"SELECT '{table}' AS dataset_name, column_name, rid, value FROM "
            f"(SELECT row_number() OVER () AS rid, {values} FROM {table}) t "
            f"UNPIVOT INCLUDE NULLS (value FOR column_name IN ({names}))"
        )
    return " UNION ALL ".join(parts)


_STORED_TEXT_SQL = " OR ".join(
    f"(c.dataset_name = '{t}' AND c.column_name IN ({', '.join(repr(c) for c, k in cols if k == 'string') or 'NULL'}))"
    for t, cols in RAW_SCHEMAS.items()
)
_PY_SPACE = r"\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

VALIDATE_RAW_DATASETS_SQL = f"""
WITH p AS ({PROFILE_SQL}),
tables AS (SELECT dataset_name, max(row_count) AS row_count FROM p GROUP BY 1),
r AS (
  SELECT q.dataset_name, q.column_name, q.rule, q.min, q.max, q.regex, p.stored_type, p.inferred_type, p.null_count,
    t.row_count,
    CASE WHEN p.column_name IS NULL THEN 'column ' || q.column_name || ' does not exist in ' || q.dataset_name
         WHEN q.rule = 'expect_column_values_to_be_between' AND q.min IS NULL AND q.max IS NULL
              THEN 'range rule has neither a minimum nor a maximum'
         WHEN q.rule = 'expect_column_values_to_be_between'
              AND p.inferred_type NOT IN ('bigint', 'int', 'double', 'boolean')
              THEN 'range rule on column ' || q.column_name || ' of type ' || p.inferred_type || ', which is not numeric'
         WHEN q.rule = 'expect_column_values_to_match_regex' AND q.regex IS NULL THEN 'pattern rule has no pattern'
         WHEN q.rule = 'expect_column_values_to_match_regex' AND p.stored_type <> 'string'
              THEN 'pattern rule on column ' || q.column_name || ' of type ' || p.stored_type || ', which is not text'
         WHEN q.rule NOT IN ('expect_column_values_to_not_be_null', 'expect_column_values_to_be_unique',
              'expect_column_values_to_be_between', 'expect_column_values_to_match_regex') THEN 'unknown rule ' || q.rule
    END AS error
  FROM quality_rules q
  JOIN tables t ON t.dataset_name = q.dataset_name
  LEFT JOIN p ON p.dataset_name = q.dataset_name AND p.column_name = q.column_name
),
cells AS (
  SELECT c.dataset_name, c.column_name, c.value,
    CASE WHEN ({_STORED_TEXT_SQL}) THEN p.inferred_type ELSE 'stored' END AS kind
  FROM ({_cells_sql()}) c JOIN p ON p.dataset_name = c.dataset_name AND p.column_name = c.column_name
  WHERE c.value IS NOT NULL
),
typed AS (
  SELECT dataset_name, column_name, value,
    value AS text,
    CASE WHEN kind = 'boolean' THEN CASE WHEN value IN ('True', 'TRUE', 'true') THEN 1.0 ELSE 0.0 END
         WHEN kind = 'string' THEN NULL
         ELSE TRY_CAST(CASE WHEN value = 'true' THEN '1' WHEN value = 'false' THEN '0' ELSE value END AS DOUBLE) END AS num
  FROM cells
),
offending AS (
  SELECT r.dataset_name, r.column_name, r.rule, t.text,
    CASE WHEN r.rule = 'expect_column_values_to_match_regex' THEN NULL ELSE t.num END AS num, count(*) AS n
  FROM r JOIN typed t ON t.dataset_name = r.dataset_name AND t.column_name = r.column_name
  WHERE r.error IS NULL AND (
    (r.rule = 'expect_column_values_to_be_between'
       AND ((r.min IS NOT NULL AND t.num < r.min) OR (r.max IS NOT NULL AND t.num > r.max)))
    OR (r.rule = 'expect_column_values_to_match_regex' AND NOT regexp_matches(t.text,
        CASE WHEN ends_with(replace(r.regex, '\\s', '{_PY_SPACE}'), '$')
             THEN left(replace(r.regex, '\\s', '{_PY_SPACE}'), -1) || '\\n?$'
             ELSE replace(r.regex, '\\s', '{_PY_SPACE}') END))
    OR r.rule = 'expect_column_values_to_be_unique')
  GROUP BY ALL
),
bad AS (
  SELECT * FROM offending WHERE rule <> 'expect_column_values_to_be_unique' OR n > 1
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dataset_name, column_name, rule ORDER BY num NULLS FIRST, text) AS rn
  FROM bad
),
agg AS (
  SELECT dataset_name, column_name, rule, sum(n) AS unexpected,
    list(text ORDER BY rn) FILTER (WHERE rn <= 20) AS sample
  FROM ranked GROUP BY ALL
)
SELECT r.dataset_name, r.column_name, r.rule,
  r.error IS NULL AND (CASE WHEN r.rule = 'expect_column_values_to_not_be_null' THEN r.null_count
                            ELSE coalesce(a.unexpected, 0) END) = 0 AS success,
  CASE WHEN r.error IS NULL THEN r.row_count END AS element_count,
  CASE WHEN r.error IS NULL THEN r.null_count END AS missing_count,
  CASE WHEN r.error IS NULL THEN CAST(CASE WHEN r.rule = 'expect_column_values_to_not_be_null' THEN r.null_count
                                           ELSE coalesce(a.unexpected, 0) END AS BIGINT) END AS unexpected_count,
  CASE WHEN r.error IS NULL THEN
    CASE WHEN r.rule = 'expect_column_values_to_not_be_null' THEN 100.0 * r.null_count / nullif(r.row_count, 0)
         ELSE 100.0 * coalesce(a.unexpected, 0) / nullif(r.row_count - r.null_count, 0) END END AS unexpected_percent,
  CASE WHEN r.error IS NULL AND r.rule <> 'expect_column_values_to_not_be_null'
       THEN coalesce(a.sample, []) ELSE CAST([] AS VARCHAR[]) END AS sample,
  r.error
FROM r LEFT JOIN agg a ON a.dataset_name = r.dataset_name AND a.column_name = r.column_name AND a.rule = r.rule
"""

VALIDATION_SUMMARY_SQL = f"""
SELECT dataset_name, count(*) = count(*) FILTER (WHERE success) AS success, count(*) AS evaluated,
  count(*) FILTER (WHERE success) AS successful, count(*) - count(*) FILTER (WHERE success) AS unsuccessful,
  100.0 * count(*) FILTER (WHERE success) / count(*) AS success_percent
FROM ({VALIDATE_RAW_DATASETS_SQL}) v GROUP BY dataset_name
"""

WRITE_VALIDATION_HISTORY_SQL = f"""
SELECT run_id, dataset_name, column_name, rule, success, unexpected_count
FROM ({VALIDATE_RAW_DATASETS_SQL}) v, (SELECT 'run_1' AS run_id UNION ALL SELECT 'run_2') runs
"""
