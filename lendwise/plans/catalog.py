"""Catalog jobs: profile the raw datasets, keep the catalog up to date,
learn rules and store them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwise.operators import catalog as cat
from lendwise.operators.approximate import approx_column_profile as _approx_profile
from lendwise.operators.profiling import profile_tables
from lendwise.operators.rules import RULE_COLUMNS, learn_rules, merge_rules, rules_as_json
from lendwise.plans.cleaning import DECIMAL_TEXT_SQL, untoken_sql
from lendwise.plans.common import raw_tables
from lendwise.session import new_folder, shared_root
from lendwise.sources.sinks import write_parquet
from lendwise.sources.tables import RAW_DATASETS, read_table, table_path


def raw_paths(folder: str) -> dict[str, str]:
    return {name: table_path(folder, name) for name in RAW_DATASETS}


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog type, row, null and distinct counts, has-null and is-unique
    flags of every column of the six raw datasets."""
    return profile_tables(raw_tables(spark, folder)).select(
        "dataset_name",
        "column_name",
        "catalog_type",
        "row_count",
        "null_count",
        "distinct_count",
        "nullable",
        "uniqueness",
    ).withColumnRenamed("catalog_type", "data_type")


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw column's inferred type and its portable catalog name."""
    return profile_tables(raw_tables(spark, folder), distinct=None).select(
        "dataset_name", "column_name", "inferred_type", "catalog_type"
    )


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact row and null counts with HyperLogLog distinct counts."""
    return _approx_profile(raw_tables(spark, folder))


def register_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Register the six raw datasets, keeping existing ids and paths, and
    write the updated dataset table."""
    out = new_folder(spark, "catalog-datasets")
    updated = cat.register_datasets(spark, read_table(spark, folder, "catalog_datasets"), raw_paths(folder))
    write_parquet(updated, out)
    return spark.read.parquet(out)


def dataset_columns_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each registered dataset's catalogued columns and stored rules."""
    return cat.dataset_columns(read_table(spark, folder, "catalog_datasets"), read_table(spark, folder, "catalog_columns"))


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """New, vanished and retyped columns of the raw datasets against the
    catalog."""
    current = profile_tables(raw_tables(spark, folder), distinct=None)
    return cat.schema_drift(
        current,
        read_table(spark, folder, "catalog_datasets"),
        read_table(spark, folder, "catalog_columns"),
        RAW_DATASETS,
    )


def update_catalog(spark: SparkSession, raw: dict, datasets: DataFrame, columns: DataFrame, paths: dict):
    """(datasets, columns, profile) after profiling ``raw`` and upserting.

    The profile feeds several outputs, so it is checkpointed once into the
    shared checkpoint folder instead of being recomputed for each.
    """
    shared_root(spark)
    profile = profile_tables(raw).checkpoint()
    new_datasets = cat.register_datasets(spark, datasets, paths)
    new_columns = cat.upsert_columns(columns, cat.observed_columns(profile, new_datasets))
    return new_datasets, new_columns, profile


def catalog_into(spark: SparkSession, folder: str, catalog_folder: str, out: str) -> DataFrame:
    """Profile the raw datasets in ``folder`` and upsert the catalog kept in
    ``catalog_folder`` (``catalog_datasets`` and ``catalog_columns``),
    writing the new catalog to ``out``. Returns the written column table."""
    datasets, columns, _ = update_catalog(
        spark,
        raw_tables(spark, folder),
        read_table(spark, catalog_folder, "catalog_datasets"),
        read_table(spark, catalog_folder, "catalog_columns"),
        raw_paths(folder),
    )
    write_parquet(datasets, table_path(out, "catalog_datasets"))
    write_parquet(columns, table_path(out, "catalog_columns"))
    return read_table(spark, out, "catalog_columns")


def catalog_raw_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the six raw datasets and upsert the catalog: register missing
    datasets, refresh observed columns, keep stored rules."""
    return catalog_into(spark, folder, folder, new_folder(spark, "catalog"))


def learn_validation_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Not-null, unique, range and pattern rules learned from the raw
    datasets' own values."""
    return learn_rules(profile_tables(raw_tables(spark, folder)))


def store_rules_in_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The upserted catalog with each profiled column's learned rules as a
    JSON list."""
    datasets, columns, profile = update_catalog(
        spark,
        raw_tables(spark, folder),
        read_table(spark, folder, "catalog_datasets"),
        read_table(spark, folder, "catalog_columns"),
        raw_paths(folder),
    )
    return cat.store_rules(columns, datasets, rules_as_json(learn_rules(profile)), profile)


def learn_and_store_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Learn rules for every existing raw column, merge them into the stored
    suite, write the suite and the catalog's JSON rules; return the suite."""
    out = new_folder(spark, "rules")
    datasets, columns, profile = update_catalog(
        spark,
        raw_tables(spark, folder),
        read_table(spark, folder, "catalog_datasets"),
        read_table(spark, folder, "catalog_columns"),
        raw_paths(folder),
    )
    learned = learn_rules(profile)
    suite = merge_rules(read_table(spark, folder, "quality_rules"), learned)
    write_parquet(suite, table_path(out, "quality_rules"))
    write_parquet(datasets, table_path(out, "catalog_datasets"))
    write_parquet(cat.store_rules(columns, datasets, rules_as_json(learned), profile), table_path(out, "catalog_columns"))
    return read_table(spark, out, "quality_rules").select(*RULE_COLUMNS)


# Expected results stated in SQL (DuckDB) over the raw tables, for the tests. The raw
# datasets' stored columns and Spark type names, in table order.
RAW_SCHEMAS = {
    "customers": [
        ("customer_id", "string"), ("emp_title", "string"), ("emp_length", "string"),
        ("home_ownership", "string"), ("verification_status", "string"), ("annual_inc", "string"),
        ("annual_inc_joint", "double"), ("addr_state", "string"), ("avg_cur_bal", "double"),
        ("tot_cur_bal", "double"),
    ],
    "loan_data": [
        ("loan_id", "bigint"), ("customer_id", "string"), ("loan_status", "string"), ("loan_amount", "double"),
        ("term", "string"), ("int_rate", "string"), ("pymnt_plan", "string"), ("purpose", "string"),
        ("issue_year", "double"), ("issue_d", "string"), ("notes", "string"), ("source_file", "string"),
        ("landed_at", "timestamp"),
    ],
    "loan_with_region": [("loan_id", "bigint"), ("loan_amount", "double"), ("region", "string")],
    "state_with_region": [("state", "string"), ("subregion", "string"), ("region", "string")],
    "loan_purposes": [("purpose", "string")],
    "loan_count_yearwise": [("issue_year", "double"), ("loan_count", "bigint")],
}


def _profile_column_sql(table: str, ordinal: int, column: str, kind: str) -> str:
    if kind == "string":
        v = untoken_sql(column)
        inferred = (
            "CASE WHEN count(v) = 0 THEN 'double' "
            "WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+')) THEN 'bigint' "
            f"WHEN bool_and(regexp_full_match(v, '{DECIMAL_TEXT_SQL}')) THEN 'double' "
            "WHEN bool_and(v IN ('True', 'TRUE', 'true', 'False', 'FALSE', 'false')) THEN 'boolean' "
            "ELSE 'string' END"
        )
        lo = (
            f"CASE WHEN ({inferred}) IN ('bigint', 'double') THEN min(TRY_CAST(v AS DOUBLE)) "
            f"WHEN ({inferred}) = 'boolean' THEN min(CASE WHEN v IN ('True', 'TRUE', 'true') THEN 1.0 ELSE 0.0 END) END"
        )
        hi = lo.replace("min(", "max(")
    else:
        v = column
        inferred = f"'{kind}'"
        numeric = kind in ("bigint", "double", "boolean")
        lo = "min(CAST(v AS DOUBLE))" if numeric else "CAST(NULL AS DOUBLE)"
        hi = "max(CAST(v AS DOUBLE))" if numeric else "CAST(NULL AS DOUBLE)"
    return f"""
SELECT '{table}' AS dataset_name, '{column}' AS column_name, {ordinal} AS ordinal, '{kind}' AS stored_type, {inferred} AS inferred_type,
  count(*) AS row_count, count(*) - count(v) AS null_count, count(DISTINCT CAST(v AS VARCHAR)) AS distinct_count,
  {lo} AS min_value, {hi} AS max_value
FROM (SELECT {v} AS v FROM {table}) c"""


_PROFILE_SQL = " UNION ALL ".join(
    _profile_column_sql(table, i + 1, column, kind)
    for table, columns in RAW_SCHEMAS.items()
    for i, (column, kind) in enumerate(columns)
)

_CATALOG_TYPE_SQL = (
    "CASE inferred_type WHEN 'bigint' THEN 'INTEGER' WHEN 'int' THEN 'INTEGER' WHEN 'double' THEN 'FLOAT' "
    "WHEN 'string' THEN 'VARCHAR' WHEN 'boolean' THEN 'BOOLEAN' WHEN 'timestamp' THEN 'TIMESTAMP' ELSE 'TEXT' END"
)

PROFILE_SQL = f"""
SELECT dataset_name, column_name, ordinal, stored_type, inferred_type, {_CATALOG_TYPE_SQL} AS catalog_type, row_count, null_count,
  distinct_count, null_count > 0 AS nullable,
  distinct_count + CASE WHEN null_count > 0 THEN 1 ELSE 0 END = row_count AS uniqueness, min_value, max_value
FROM ({_PROFILE_SQL}) p
"""

COLUMN_PROFILE_SQL = f"""
SELECT dataset_name, column_name, catalog_type AS data_type, row_count, null_count, distinct_count, nullable, uniqueness
FROM ({PROFILE_SQL}) p
"""

INFER_COLUMN_TYPES_SQL = f"SELECT dataset_name, column_name, inferred_type, catalog_type FROM ({PROFILE_SQL}) p"

LEARN_VALIDATION_RULES_SQL = f"""
WITH p AS ({PROFILE_SQL})
SELECT dataset_name, column_name, 'expect_column_values_to_not_be_null' AS rule, CAST(NULL AS DOUBLE) AS min,
  CAST(NULL AS DOUBLE) AS max, CAST(NULL AS VARCHAR) AS regex FROM p WHERE null_count = 0
UNION ALL SELECT dataset_name, column_name, 'expect_column_values_to_be_unique', NULL, NULL, NULL FROM p WHERE uniqueness
UNION ALL SELECT dataset_name, column_name, 'expect_column_values_to_be_between', min_value, max_value, NULL FROM p
  WHERE inferred_type IN ('bigint', 'double', 'boolean') AND min_value IS NOT NULL
UNION ALL SELECT dataset_name, column_name, 'expect_column_values_to_match_regex', NULL, NULL, '^[A-Za-z0-9_\\s]*$'
  FROM p WHERE inferred_type = 'string'
"""

SCHEMA_DRIFT_REPORT_SQL = f"""
WITH now AS (SELECT dataset_name, column_name, catalog_type AS new_type FROM ({PROFILE_SQL}) p),
was AS (SELECT d.dataset_name, c.column_name, c.data_type AS old_type FROM catalog_datasets d
        JOIN catalog_columns c ON c.dataset_id = d.dataset_id
        WHERE d.dataset_name IN ({", ".join(f"'{t}'" for t in RAW_SCHEMAS)}))
SELECT coalesce(now.dataset_name, was.dataset_name) AS dataset_name, coalesce(now.column_name, was.column_name) AS column_name,
  CASE WHEN was.column_name IS NULL THEN 'new' WHEN now.column_name IS NULL THEN 'vanished'
       WHEN was.old_type IS DISTINCT FROM now.new_type THEN 'retyped' ELSE 'same' END AS change,
  was.old_type, now.new_type
FROM now FULL OUTER JOIN was ON now.dataset_name = was.dataset_name AND now.column_name = was.column_name
"""

DATASET_COLUMNS_LOOKUP_SQL = """
SELECT d.dataset_name, c.column_name, c.data_type, c.nullable, c.uniqueness, c.validation_rules
FROM catalog_datasets d JOIN catalog_columns c ON c.dataset_id = d.dataset_id
"""

CATALOG_RAW_DATASETS_SQL = f"""
WITH p AS ({PROFILE_SQL}),
missing AS (SELECT dataset_name FROM (SELECT DISTINCT dataset_name FROM p) n
            WHERE dataset_name NOT IN (SELECT dataset_name FROM catalog_datasets)),
ids AS (SELECT dataset_id, dataset_name FROM catalog_datasets
        UNION ALL
        SELECT (SELECT coalesce(max(dataset_id), 0) FROM catalog_datasets)
               + row_number() OVER (ORDER BY dataset_name), dataset_name FROM missing),
obs AS (SELECT ids.dataset_id, p.column_name, p.catalog_type AS data_type, p.nullable, p.uniqueness
        FROM p JOIN ids ON p.dataset_name = ids.dataset_name)
SELECT coalesce(obs.dataset_id, c.dataset_id) AS dataset_id, coalesce(obs.column_name, c.column_name) AS column_name,
  CASE WHEN obs.dataset_id IS NOT NULL THEN obs.data_type ELSE c.data_type END AS data_type,
  CASE WHEN obs.dataset_id IS NOT NULL THEN obs.nullable ELSE c.nullable END AS nullable,
  CASE WHEN obs.dataset_id IS NOT NULL THEN obs.uniqueness ELSE c.uniqueness END AS uniqueness,
  c.validation_rules
FROM obs FULL OUTER JOIN catalog_columns c ON obs.dataset_id = c.dataset_id AND obs.column_name = c.column_name
"""

LEARN_AND_STORE_RULES_SQL = f"""
WITH learned AS ({LEARN_VALIDATION_RULES_SQL})
SELECT * FROM learned
UNION ALL
SELECT q.dataset_name, q.column_name, q.rule, q.min, q.max, q.regex FROM quality_rules q
WHERE NOT EXISTS (SELECT 1 FROM learned l WHERE l.dataset_name = q.dataset_name AND l.column_name = q.column_name
                  AND l.rule = q.rule)
"""

STORE_RULES_IN_CATALOG_SQL = f"""
WITH learned AS ({LEARN_VALIDATION_RULES_SQL}),
ids AS (
  SELECT dataset_id, dataset_name FROM catalog_datasets
  UNION ALL
  SELECT (SELECT coalesce(max(dataset_id), 0) FROM catalog_datasets) + row_number() OVER (ORDER BY dataset_name),
    dataset_name
  FROM (SELECT DISTINCT dataset_name FROM ({PROFILE_SQL}) p
        WHERE dataset_name NOT IN (SELECT dataset_name FROM catalog_datasets)) m
),
as_json AS (
  SELECT p.dataset_name, p.column_name,
    coalesce('[' || string_agg(
      CASE WHEN l.rule = 'expect_column_values_to_be_between'
             THEN '{{"rule":"' || l.rule || '","min":' || CAST(l.min AS VARCHAR) || ',"max":' || CAST(l.max AS VARCHAR) || '}}'
           WHEN l.rule = 'expect_column_values_to_match_regex'
             THEN '{{"rule":"' || l.rule || '","regex":' || to_json(l.regex) || '}}'
           ELSE '{{"rule":"' || l.rule || '"}}' END, ','
      ORDER BY CASE l.rule WHEN 'expect_column_values_to_not_be_null' THEN 1 WHEN 'expect_column_values_to_be_unique'
        THEN 2 WHEN 'expect_column_values_to_be_between' THEN 3 ELSE 4 END) || ']', '[]') AS rules_json
  FROM ({PROFILE_SQL}) p LEFT JOIN learned l ON l.dataset_name = p.dataset_name AND l.column_name = p.column_name
  GROUP BY p.dataset_name, p.column_name
),
new_rules AS (SELECT ids.dataset_id, j.column_name, j.rules_json FROM as_json j JOIN ids ON ids.dataset_name = j.dataset_name)
SELECT c.dataset_id, c.column_name, c.data_type, c.nullable, c.uniqueness,
  coalesce(n.rules_json, c.validation_rules) AS validation_rules
FROM ({CATALOG_RAW_DATASETS_SQL}) c LEFT JOIN new_rules n ON n.dataset_id = c.dataset_id AND n.column_name = c.column_name
"""
