"""All stages over the raw datasets in one run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.operators import catalog as cat
from lendwise.operators.rules import learn_rules, merge_rules, rules_as_json
from lendwise.plans.catalog import raw_paths, update_catalog
from lendwise.plans.checks import suite_results
from lendwise.plans.cleaning import clean_raw_datasets
from lendwise.plans.common import raw_tables
from lendwise.plans.reports import publish_marts_to
from lendwise.session import new_folder, shared_root
from lendwise.sources.sinks import append_history, read_history, write_parquet
from lendwise.sources.tables import CLEANED_NAMES, read_table, table_path


def run_all_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog the raw datasets, learn rules, validate, clean and publish the
    marts, each stage from what earlier ones stored; report every table written
    with its rows.

    Failed rules are results, not failures; a stage that fails ends the run.
    Results of earlier runs stay, and names of cleaned tables and marts lead to
    the newest version."""
    out = new_folder(spark, "stages")
    datasets, columns, profile = update_catalog(
        spark,
        raw_tables(spark, folder),
        read_table(spark, folder, "catalog_datasets"),
        read_table(spark, folder, "catalog_columns"),
        raw_paths(folder),
    )
    write_parquet(datasets, table_path(out, "catalog_datasets"))
    write_parquet(columns, table_path(f"{out}/observed", "catalog_columns"))
    datasets, columns = read_table(spark, out, "catalog_datasets"), read_table(spark, f"{out}/observed", "catalog_columns")

    learned = learn_rules(profile)
    write_parquet(merge_rules(read_table(spark, folder, "quality_rules"), learned), table_path(out, "quality_rules"))
    write_parquet(cat.store_rules(columns, datasets, rules_as_json(learned), profile), table_path(out, "catalog_columns"))

    history, run_id = f"{shared_root(spark)}/lendwise/validation/results", f"run_{uuid.uuid4().hex[:12]}"
    append_history(suite_results(spark, folder, out, profile), history, run_id)

    cleaned = clean_raw_datasets(spark, folder).selectExpr("'clean' AS stage", "dataset_name AS table_name", "row_count")
    tables = {raw: spark.table(f"cleaned_{name}") for raw, name in CLEANED_NAMES.items()}
    marts = publish_marts_to(spark, tables, f"{out}/marts")

    def rows(stage: str, name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count("*").alias("row_count")).select(F.lit(stage).alias("stage"), F.lit(name).alias("table_name"), "row_count")

    return (
        rows("catalog", "datasets", datasets)
        .unionByName(rows("catalog", "columns", read_table(spark, out, "catalog_columns")))
        .unionByName(rows("learn", "rules", read_table(spark, out, "quality_rules")))
        .unionByName(rows("validate", "results", read_history(spark, history).where(F.col("run_id") == run_id)))
        .unionByName(cleaned)
        .unionByName(marts.selectExpr("'publish' AS stage", "mart_name AS table_name", "row_count"))
    )
