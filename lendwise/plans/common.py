"""Loading helpers shared by the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwise.operators.cleaning import CLEANERS
from lendwise.operators.profiling import inferred_types
from lendwise.operators.validation import Rule, columns_to_type
from lendwise.sources.tables import RAW_DATASETS, read_table, read_tables


def raw_tables(spark: SparkSession, folder: str, names=RAW_DATASETS) -> dict[str, DataFrame]:
    return read_tables(spark, folder, names)


def cleaned(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return CLEANERS[name](read_table(spark, folder, name))


def types_for_rules(tables: dict[str, DataFrame], rules: list[Rule], profile: DataFrame | None = None) -> dict[str, dict[str, str]]:
    """Inferred types of the text columns whose rules depend on them,
    collected (one row per column). A ``profile`` of the tables has them
    already; without it they are read from the tables."""
    found = {name: columns_to_type(df, name, rules) for name, df in tables.items()}
    chosen = {name: tables[name].select(*(f"`{c}`" for c in columns)) for name, columns in found.items() if columns}
    out: dict[str, dict[str, str]] = {name: {} for name in tables}
    if profile is None:
        profile = inferred_types(chosen) if chosen else None
    for r in profile.select("dataset_name", "column_name", "inferred_type").collect() if profile else []:
        if r["column_name"] in found.get(r["dataset_name"], []):
            out[r["dataset_name"]][r["column_name"]] = r["inferred_type"]
    return out
