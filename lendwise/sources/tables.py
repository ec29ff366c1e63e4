"""Reading the project's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The six raw datasets the jobs catalogue, validate and clean.
RAW_DATASETS = (
    "customers",
    "loan_data",
    "loan_with_region",
    "state_with_region",
    "loan_purposes",
    "loan_count_yearwise",
)
# Catalog tables kept by earlier runs.
CATALOG_TABLES = ("catalog_datasets", "catalog_columns", "quality_rules")
# Names the cleaned datasets are published under.
CLEANED_NAMES = {
    "customers": "customer_data",
    "loan_data": "loan_data",
    "loan_with_region": "loan_with_region",
    "state_with_region": "state_with_region",
    "loan_purposes": "loan_purposes",
    "loan_count_yearwise": "loan_count_yearwise",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, names=RAW_DATASETS) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in names}


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any storage."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)
