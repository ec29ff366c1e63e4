"""Jobs that learn from the data alone what it should look like and how its
tables belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwise.operators import join_keys, linkage, value_patterns
from lendwise.operators.cleaning import clean_all
from lendwise.plans.common import cleaned, raw_tables
from lendwise.session import new_folder
from lendwise.sources.sinks import write_parquet
from lendwise.sources.tables import CLEANED_NAMES


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    path = new_folder(df.sparkSession, purpose)
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def learn_value_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """A text pattern for each text column of the raw datasets that at least 95%
    of its values have, and how many values it accepts and rejects."""
    return value_patterns.learned_patterns(_stored(value_patterns.column_shapes(raw_tables(spark, folder)), "shapes"))


def discover_join_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Columns that join the cleaned tables, and how completely."""
    tables = {CLEANED_NAMES[name]: df for name, df in clean_all(raw_tables(spark, folder)).items()}
    return join_keys.join_keys(_stored(join_keys.column_values(tables), "column-values"), join_keys.comparable_columns(tables))


def link_borrower_records(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of borrower ids whose records are one person's by all else."""
    return linkage.linked_borrowers(cleaned(spark, folder, "customers"))
