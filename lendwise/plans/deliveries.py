"""Jobs over delivered files: column history and checks with learned rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.operators import deliveries, drift, running_profiles
from lendwise.session import new_folder, shared_root
from lendwise.functions.tokens import null_token_cells
from lendwise.operators.profiling import apply_inferred_types
from lendwise.sources.csv_records import csv_records, named_cells, text_table
from lendwise.sources.deliveries import file_cells, store_files
from lendwise.sources.sinks import write_parquet
from lendwise.sources.tables import exists, read_table, table_path


def _kept(df: DataFrame, path: str) -> DataFrame:
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def catalog_history(spark: SparkSession, folder: str, history: str | None = None) -> DataFrame:
    """Catalog the columns of each delivered file as a run of its own, and show
    what changed since the dataset's previous file.

    Runs are kept by run id under ``history`` (a new folder unless given);
    cataloguing a file again replaces only its own run."""
    files = read_table(spark, folder, "delivered_files")
    history = history or new_folder(spark, "catalog-history")
    changes = deliveries.column_changes(files, deliveries.file_profiles(deliveries.counted_values(files)))
    (
        changes.repartition("run_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(history)
    )
    return spark.read.schema(changes.schema).parquet(history).select(*changes.columns)


def validate_deliveries_with_learned_rules(
    spark: SparkSession, folder: str, known: str | None = None, out: str | None = None
) -> DataFrame:
    """Check each delivered file against the rules that its dataset's earlier
    files taught, then learn from it.

    The merged suite is stored as table ``quality_rules`` under ``out`` (a new
    folder unless given), beside each file's results. A later run that gets
    this folder as ``known`` starts with that suite."""
    files = read_table(spark, folder, "delivered_files")
    out = out or new_folder(spark, "delivery-checks")
    values = _kept(deliveries.counted_values(files), f"{out}/values")
    profiles = _kept(deliveries.file_profiles(values), f"{out}/profiles")
    suite = read_table(spark, known, "quality_rules") if known else None
    learned = deliveries.learned_by_file(files, profiles, suite)
    write_parquet(deliveries.latest_suite(learned), table_path(out, "quality_rules"))
    return _kept(deliveries.check_deliveries(files, values, profiles, learned), f"{out}/results")


def load_delivered_datasets(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Scan the delivered CSV files of every dataset from storage and load each
    dataset into one typed table under ``out``; profile the columns loaded.

    Types follow from all files of a dataset together. A column that a file
    lacks is null in its records."""
    out = out or f"{shared_root(spark)}/lendwise/delivered-datasets"
    store_files(read_table(spark, folder, "delivered_files"), f"{out}/files")
    dataset = F.regexp_extract("file", "/dataset_name=([^/]*)/", 1).alias("dataset_name")
    records = _kept(csv_records(spark, f"{out}/files").select("*", dataset), f"{out}/records")
    headers = _kept(records.where("header"), f"{out}/headers")
    datasets = [row[0] for row in headers.select("dataset_name").distinct().orderBy("dataset_name").collect()]
    parts, columns = {}, {}
    for name in datasets:
        parts[name], columns[name] = named_cells(*(some.where(F.col("dataset_name") == name) for some in (records, headers)))
    rows, _ = named_cells(records, headers)
    profiles = _kept(deliveries.dataset_profiles(rows.select(dataset, "names", "cells"), columns), f"{out}/profiles")
    types: dict[str, dict[str, str]] = {name: {} for name in datasets}
    for row in profiles.select("dataset_name", "column_name", "inferred_type").collect():
        types[row["dataset_name"]][row["column_name"]] = row["inferred_type"]
    for name in datasets:
        typed = apply_inferred_types(null_token_cells(text_table(parts[name], columns[name])), types[name])
        write_parquet(typed, table_path(f"{out}/tables", name))
    return profiles.select("dataset_name", "column_name", "inferred_type", "row_count", "null_count", "distinct_count")


def monitor_delivery_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the delivered files' number columns with how far they moved since
    the delivery before, and whether that is more than chance."""
    files = read_table(spark, folder, "delivered_files")
    numbers = _kept(drift.delivered_numbers(file_cells(files)), f"{new_folder(spark, 'delivery-drift')}/numbers")
    return drift.delivery_drift(files, numbers)


def cumulative_delivery_profile(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The running profile of everything delivered so far, month by month.

    Each delivery's own profile is kept under ``store`` (a new folder unless
    given). Only deliveries that it lacks are read; the running profile comes
    from the stored ones."""
    files = read_table(spark, folder, "delivered_files")
    store = store or new_folder(spark, "delivery-profiles")
    new = files
    if exists(spark, store):
        new = files.join(spark.read.parquet(store).select("path").distinct(), "path", "left_anti")
    profiles = running_profiles.delivery_profiles(new, file_cells(new))
    profiles.write.mode("append").parquet(store)
    return running_profiles.running_profile(spark.read.schema(profiles.schema).parquet(store))
