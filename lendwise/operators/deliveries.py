"""What delivered CSV files hold, and how deliveries of a dataset differ.

Files are rows of (path, dataset_name, delivered_at, content). Their cells are
counted by value once; column types, flags, learned rules and violations all
come from those counts. Numbers and booleans compare by value, text exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.numbers import DECIMAL_TEXT, FALSE_TEXTS, INTEGER_TEXT, TRUE_TEXTS, parse_boolean, parse_decimal
from lendwise.functions.patterns import DEFAULT_TEXT_PATTERN, to_java_regex
from lendwise.functions.tokens import without_token
from lendwise.operators.profiling import catalog_type
from lendwise.operators.rules import RULE_COLUMNS, RULE_KEY, learn_rules
from lendwise.operators.validation import BETWEEN, MATCH, NOT_NULL, UNIQUE
from lendwise.sources.deliveries import file_cells

COLUMN = ["path", "column_name"]


def counted_values(files: DataFrame) -> DataFrame:
    """path, column_name, inferred_type, value, num, n: how often each distinct
    value occurs in each column of each file (null tokens are null)."""
    return counted_cells(file_cells(files))


def counted_cells(cells: DataFrame) -> DataFrame:
    """The same from cells: path, column_name, value and n, how many there are."""
    text = F.col("text")
    counted = cells.groupBy(*COLUMN, without_token(F.col("value")).alias("text")).agg(F.sum("n").alias("n"))
    types = counted.groupBy(*COLUMN).agg(
        F.when(F.count("text") == 0, "double")
        .when(F.bool_and(text.rlike(INTEGER_TEXT)), "bigint")
        .when(F.bool_and(text.rlike(DECIMAL_TEXT)), "double")
        .when(F.bool_and(text.isin(*TRUE_TEXTS, *FALSE_TEXTS)), "boolean")
        .otherwise("string")
        .alias("inferred_type")
    )
    kind = F.col("inferred_type")
    num = F.when(kind.isin("bigint", "double"), parse_decimal(text)).when(
        kind == "boolean", parse_boolean(text).cast("double")
    )
    # Integers of any length: no plus sign, no leading zeros, no negative zero.
    whole = F.regexp_replace(F.regexp_replace(text, r"^\+?(-?)0*(?=[0-9])", "$1"), "^-0$", "0")
    value = (
        F.when(kind == "bigint", whole)
        .when(kind == "double", (num + F.lit(0.0)).cast("string"))
        .when(kind == "boolean", F.lower(text))
        .otherwise(text)
    )
    return (
        counted.join(types, COLUMN)
        .groupBy(*COLUMN, "inferred_type", value.alias("value"))
        .agg(F.max(num).alias("num"), F.sum("n").alias("n"))
    )


def file_profiles(values: DataFrame) -> DataFrame:
    """One row per file and column, from :func:`counted_values`."""
    present, n = F.col("value").isNotNull(), F.col("n")

    def rows(condition):
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0))

    odd_text = (F.col("inferred_type") == "string") & ~F.col("value").rlike(to_java_regex(DEFAULT_TEXT_PATTERN))
    return (
        values.groupBy(*COLUMN, "inferred_type")
        .agg(
            F.sum("n").alias("row_count"),
            rows(~present).alias("null_count"),
            F.count("value").alias("distinct_count"),
            rows(present & (n > 1)).alias("repeated_count"),
            rows(present & odd_text).alias("unmatched_count"),
            F.min("num").alias("min_value"),
            F.max("num").alias("max_value"),
        )
        .withColumn("data_type", catalog_type(F.col("inferred_type")))
        .withColumn("nullable", F.col("null_count") > 0)
        .withColumn("uniqueness", F.col("distinct_count") + F.col("nullable").cast("int") == F.col("row_count"))
    )


def delivery_order(files: DataFrame) -> DataFrame:
    """path, dataset_name, delivered_at, turn: the place of each file among
    its dataset's deliveries, from 1."""
    order = Window.partitionBy("dataset_name").orderBy("delivered_at", "path")
    return files.select("path", "dataset_name", "delivered_at").withColumn("turn", F.row_number().over(order))


def column_changes(files: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each file's columns with their type and flags, and how they compare with
    the dataset's previous file: first, new, changed or same."""
    now = profiles.join(delivery_order(files), "path").withColumn("facts", F.struct("data_type", "nullable", "uniqueness"))
    before = now.select("dataset_name", "column_name", (F.col("turn") + 1).alias("turn"), F.col("facts").alias("before"))
    change = (
        F.when(F.col("turn") == 1, "first")
        .when(F.col("before").isNull(), "new")
        .when(F.col("before") != F.col("facts"), "changed")
        .otherwise("same")
    )
    return now.join(before, ["dataset_name", "column_name", "turn"], "left").select(
        F.col("path").alias("run_id"), "dataset_name", "delivered_at", "column_name", "facts.*", change.alias("change")
    )


def learned_by_file(files: DataFrame, profiles: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """dataset_name, column_name, rule, turn, version: the rules that each file
    teaches; rules of a ``known`` suite count as learned before the first."""
    version = F.struct("min", "max", "regex").alias("version")
    rules = learn_rules(profiles.withColumn("dataset_name", F.col("path"))).withColumnRenamed("dataset_name", "path")
    learned = rules.join(delivery_order(files), "path").select(*RULE_KEY, "turn", version)
    if known is not None:
        learned = learned.unionByName(known.select(*RULE_KEY, F.lit(0).alias("turn"), version))
    return learned


def latest_suite(learned: DataFrame) -> DataFrame:
    """The version of each rule that was learned last."""
    return learned.groupBy(*RULE_KEY).agg(F.max_by("version", "turn").alias("v")).select(*RULE_KEY, "v.*").select(*RULE_COLUMNS)


def check_deliveries(files: DataFrame, values: DataFrame, profiles: DataFrame, learned: DataFrame) -> DataFrame:
    """Check each file against the rules learned before it came.

    One row per file and rule. A rule on a column that the file lacks, a range
    rule on text and a pattern rule on anything else are errors: no success and
    no count. Columns without any value can only fail the not-null rule.
    """
    every = learned.select(*RULE_KEY).distinct().join(delivery_order(files), "dataset_name")
    earlier = Window.partitionBy(*RULE_KEY).orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    suites = (
        every.join(learned, [*RULE_KEY, "turn"], "full")
        .withColumn("version", F.last("version", ignorenulls=True).over(earlier))
        .where("path IS NOT NULL AND version IS NOT NULL")
        .select("path", *RULE_KEY, "version.min", "version.max")
    )
    outside = (
        suites.where(F.col("rule") == BETWEEN)
        .join(values, COLUMN)
        .where("num < min OR num > max")
        .groupBy(*COLUMN)
        .agg(F.sum("n").alias("outside_count"))
    )
    rule, text = F.col("rule"), F.col("inferred_type") == "string"
    violations = (
        F.when(F.col("row_count").isNull(), None)
        .when(rule == NOT_NULL, F.col("null_count"))
        .when(F.col("distinct_count") == 0, 0)
        .when(rule == UNIQUE, F.col("repeated_count"))
        .when((rule == BETWEEN) & ~text, F.coalesce("outside_count", F.lit(0)))
        .when((rule == MATCH) & text, F.col("unmatched_count"))
    )
    return (
        suites.join(profiles, COLUMN, "left")
        .join(outside, COLUMN, "left")
        .withColumn("unexpected_count", violations.cast("long"))
        .select(
            "path",
            "dataset_name",
            "column_name",
            "rule",
            F.coalesce(F.col("unexpected_count") == 0, F.lit(False)).alias("success"),
            "unexpected_count",
        )
    )


def dataset_profiles(rows: DataFrame, columns: dict[str, list[str]]) -> DataFrame:
    """Profile the records of each dataset's files together, as in
    :func:`file_profiles`, with ``dataset_name`` for path.

    ``rows`` has dataset_name, names (columns of the record's file) and cells;
    ``columns`` all columns of each dataset."""
    pairs = [(dataset, name) for dataset, names in columns.items() for name in names]
    every = rows.sparkSession.createDataFrame(pairs, "path string, column_name string")
    cells = rows.join(F.broadcast(every), F.col("path") == F.col("dataset_name")).select(
        "path", "column_name", F.expr("try_element_at(cells, nullif(int(array_position(names, column_name)), 0))").alias("value"), F.lit(1).cast("long").alias("n")
    )
    none = every.select("*", F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("n"))
    return file_profiles(counted_cells(cells.unionByName(none))).withColumnRenamed("path", "dataset_name")
