"""Learning data-quality rules from a table's own values, and keeping the
rule suite.

From a column profile (see :mod:`lendwise.operators.profiling`):

* ``not_be_null`` when the column has no null;
* ``be_unique`` when its distinct values plus one for any null equal its
  row count;
* ``be_between`` with the observed minimum and maximum, when its inferred
  type is bigint, double or boolean (as 0 and 1) and it has a value;
* ``match_regex`` with the project's default text pattern for every text
  column.

Learned rules pass on the data they came from, except pattern rules, which
are not learned but attached. Everything here is derived from the profile
DataFrame with column expressions; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.patterns import DEFAULT_TEXT_PATTERN
from lendwise.operators.validation import BETWEEN, MATCH, NOT_NULL, RULE_ORDER, UNIQUE

RULE_COLUMNS = ["dataset_name", "column_name", "rule", "min", "max", "regex"]
RULE_KEY = ["dataset_name", "column_name", "rule"]
RANGE_TYPES = ("bigint", "int", "double", "boolean")


def learn_rules(profile: DataFrame, pattern: str = DEFAULT_TEXT_PATTERN) -> DataFrame:
    """One row per learned rule (``RULE_COLUMNS``)."""
    none_d = F.lit(None).cast("double")
    none_s = F.lit(None).cast("string")

    def rule(order, name, cond, lo=none_d, hi=none_d, regex=none_s):
        return F.when(
            cond,
            F.struct(
                F.lit(order).alias("rule_order"),
                F.lit(name).alias("rule"),
                lo.alias("min"),
                hi.alias("max"),
                regex.alias("regex"),
            ),
        )

    candidates = F.array(
        rule(RULE_ORDER[NOT_NULL], NOT_NULL, F.col("null_count") == 0),
        rule(RULE_ORDER[UNIQUE], UNIQUE, F.coalesce(F.col("uniqueness"), F.lit(False))),
        rule(
            RULE_ORDER[BETWEEN],
            BETWEEN,
            F.col("inferred_type").isin(*RANGE_TYPES) & F.col("min_value").isNotNull(),
            F.col("min_value"),
            F.col("max_value"),
        ),
        rule(RULE_ORDER[MATCH], MATCH, F.col("inferred_type") == "string", regex=F.lit(pattern)),
    )
    return profile.select(
        "dataset_name",
        "column_name",
        F.inline(F.filter(candidates, lambda r: r.isNotNull())),
    ).select(*RULE_COLUMNS)


def merge_rules(stored: DataFrame, learned: DataFrame) -> DataFrame:
    """The stored suite with learned rules added: a learned rule replaces a
    stored one with the same (dataset, column, rule); other stored rules,
    stale ones included, stay."""
    kept = stored.select(*RULE_COLUMNS).join(learned.select(*RULE_KEY), RULE_KEY, "left_anti")
    return kept.unionByName(learned.select(*RULE_COLUMNS))


def rules_as_json(rules: DataFrame) -> DataFrame:
    """dataset_name, column_name, validation_rules: each column's rules as a
    JSON list in the order not-null, unique, range, pattern. Range rules
    carry ``min`` and ``max``, pattern rules ``regex``; no other keys."""
    order = F.coalesce(
        *[F.when(F.col("rule") == name, F.lit(pos)) for name, pos in RULE_ORDER.items()], F.lit(9)
    )
    item = F.struct(order.alias("o"), F.col("rule").alias("r"), F.struct("rule", "min", "max", "regex").alias("v"))
    return (
        rules.groupBy("dataset_name", "column_name")
        .agg(F.sort_array(F.collect_list(item)).alias("items"))
        .select(
            "dataset_name",
            "column_name",
            F.to_json(F.transform("items", lambda x: x["v"]), {"ignoreNullFields": "true"}).alias(
                "validation_rules"
            ),
        )
    )
