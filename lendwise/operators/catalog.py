"""The data catalog: registered datasets and their column metadata.

The catalog is two small tables:

* ``datasets`` (dataset_id, dataset_name, path), keyed by name;
* ``columns`` (dataset_id, column_name, data_type, nullable, uniqueness,
  validation_rules), keyed by (dataset_id, column_name).

Updates are pure functions from the old tables to the new ones (set-based
upserts with joins), so a caller writes each result to a new location and
a job never overwrites the table it is reading. Running an update twice on
unchanged data gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

DATASET_COLUMNS = ["dataset_id", "dataset_name", "path"]
COLUMN_COLUMNS = ["dataset_id", "column_name", "data_type", "nullable", "uniqueness", "validation_rules"]


def register_datasets(spark: SparkSession, datasets: DataFrame, wanted: dict[str, str]) -> DataFrame:
    """``datasets`` with every name of ``wanted`` (name -> path) present.

    A registered name keeps its id and path, even an outdated one. Absent
    names get ids above the current maximum in ascending name order.
    Other registered names stay.
    """
    asked = spark.createDataFrame(sorted(wanted.items()), "dataset_name string, path string")
    missing = asked.join(datasets.select("dataset_name"), "dataset_name", "left_anti")
    top = F.coalesce(datasets.select(F.max("dataset_id")).scalar(), F.lit(0))
    # The absent names are at most the handful the caller asked for, so one
    # ordered window over them is cheap.
    numbered = missing.select(
        (top + F.row_number().over(Window.orderBy("dataset_name"))).cast("long").alias("dataset_id"),
        "dataset_name",
        "path",
    )
    return datasets.select(*DATASET_COLUMNS).unionByName(numbered)


def upsert_columns(columns: DataFrame, observed: DataFrame) -> DataFrame:
    """Upsert observed column metadata into the catalog's column table.

    ``observed`` has dataset_id, column_name, data_type, nullable and
    uniqueness. Observed columns take the new type and flags and keep their
    stored rules (null when new); stored columns not observed, such as
    vanished columns or retired datasets, stay unchanged.
    """
    old = columns.select(*COLUMN_COLUMNS).alias("o")
    new = observed.select("dataset_id", "column_name", "data_type", "nullable", "uniqueness").alias("n")
    joined = old.join(
        new,
        (F.col("o.dataset_id") == F.col("n.dataset_id")) & (F.col("o.column_name") == F.col("n.column_name")),
        "full_outer",
    )
    seen = F.col("n.dataset_id").isNotNull()
    return joined.select(
        F.coalesce("n.dataset_id", "o.dataset_id").alias("dataset_id"),
        F.coalesce("n.column_name", "o.column_name").alias("column_name"),
        F.when(seen, F.col("n.data_type")).otherwise(F.col("o.data_type")).alias("data_type"),
        F.when(seen, F.col("n.nullable")).otherwise(F.col("o.nullable")).alias("nullable"),
        F.when(seen, F.col("n.uniqueness")).otherwise(F.col("o.uniqueness")).alias("uniqueness"),
        F.col("o.validation_rules").alias("validation_rules"),
    )


def observed_columns(profile: DataFrame, datasets: DataFrame) -> DataFrame:
    """Profile rows keyed by dataset id, in the catalog's column shape."""
    return profile.join(datasets.select("dataset_id", "dataset_name"), "dataset_name").select(
        "dataset_id",
        "column_name",
        F.col("catalog_type").alias("data_type"),
        "nullable",
        "uniqueness",
    )


def store_rules(columns: DataFrame, datasets: DataFrame, rules_json: DataFrame, profiled: DataFrame) -> DataFrame:
    """Replace ``validation_rules`` of every profiled column by its learned
    rules as JSON (``[]`` when it has none); other rows keep their text."""
    ids = datasets.select("dataset_id", "dataset_name")
    learned = (
        profiled.select("dataset_name", "column_name")
        .join(rules_json, ["dataset_name", "column_name"], "left")
        .join(ids, "dataset_name")
        .select(
            "dataset_id",
            "column_name",
            F.coalesce(F.col("validation_rules"), F.lit("[]")).alias("new_rules"),
        )
    )
    joined = columns.join(learned, ["dataset_id", "column_name"], "left")
    return joined.select(
        "dataset_id",
        "column_name",
        "data_type",
        "nullable",
        "uniqueness",
        F.coalesce(F.col("new_rules"), F.col("validation_rules")).alias("validation_rules"),
    )


def dataset_columns(datasets: DataFrame, columns: DataFrame) -> DataFrame:
    """Each registered dataset's catalogued columns with the dataset's name."""
    return datasets.select("dataset_id", "dataset_name").join(columns, "dataset_id").select(
        "dataset_name", "column_name", "data_type", "nullable", "uniqueness", "validation_rules"
    )


def dataset_rules(datasets: DataFrame, columns: DataFrame, dataset_name: str) -> DataFrame:
    """column_name, validation_rules of one registered dataset."""
    return dataset_columns(datasets, columns).where(F.col("dataset_name") == dataset_name).select(
        "column_name", "validation_rules"
    )


def schema_drift(current: DataFrame, datasets: DataFrame, columns: DataFrame, names) -> DataFrame:
    """Compare current columns and types with the catalog.

    ``current`` has dataset_name, column_name and catalog_type. One row per
    (dataset, column) on either side, for the datasets in ``names``:
    ``new``, ``vanished``, ``retyped`` or ``same``.
    """
    names = list(names)
    catalogued = (
        datasets.where(F.col("dataset_name").isin(*names))
        .select("dataset_id", "dataset_name")
        .join(columns, "dataset_id")
        .select("dataset_name", "column_name", F.col("data_type").alias("old_type"), F.lit(True).alias("was"))
    )
    now = current.where(F.col("dataset_name").isin(*names)).select(
        "dataset_name", "column_name", F.col("catalog_type").alias("new_type"), F.lit(True).alias("is")
    )
    joined = now.join(catalogued, ["dataset_name", "column_name"], "full_outer")
    change = (
        F.when(F.col("was").isNull(), "new")
        .when(F.col("is").isNull(), "vanished")
        .when(~F.col("old_type").eqNullSafe(F.col("new_type")), "retyped")
        .otherwise("same")
    )
    return joined.select("dataset_name", "column_name", change.alias("change"), "old_type", "new_type")
