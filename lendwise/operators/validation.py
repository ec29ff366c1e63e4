"""Checking tables against data-quality rules.

Four kinds of rule are supported, each named with the prefix
``expect_column_values_to_``:

* ``not_be_null``: every null (or null token) is a violation, and the
  percentage is over all rows;
* ``be_unique``: every non-null row whose value occurs more than once is a
  violation, so ``[1, 1, 2]`` has two;
* ``be_between``: non-null values outside ``[min, max]``; a null bound is
  open;
* ``match_regex``: non-null text in which the pattern (Python dialect)
  matches nowhere.

For the last three the percentage is over non-null rows, and a column with
none passes. Values are compared as stored, so the texts ``007`` and ``7``
differ; only range rules read numbers out of text. A rule that cannot run
(missing column, range rule without bounds or on a column that is not
numeric, pattern rule on a column that is not text, invalid pattern) reports
an error and null counts while the other rules still run. Failures are
reported, never enforced.

Every table is read once: the cells of its checked columns are counted by
(column, value), whose partial aggregation absorbs hot values, and each
distinct value is then judged once by the rules of its column. Violation
counts and samples both come from those counted values. Results can be
grouped, e.g. by landing file.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import DoubleType, FloatType, StringType, TimestampType

from lendwise.functions.numbers import DECIMAL_TEXT, FALSE_TEXTS, TRUE_TEXTS, ratio
from lendwise.functions.patterns import to_java_regex
from lendwise.functions.sqltext import quote_name, quote_text
from lendwise.functions.sqltext import without_token as sql_without_token
from lendwise.session import shared_root

RULE_PREFIX = "expect_column_values_to_"
NOT_NULL = RULE_PREFIX + "not_be_null"
UNIQUE = RULE_PREFIX + "be_unique"
BETWEEN = RULE_PREFIX + "be_between"
MATCH = RULE_PREFIX + "match_regex"
RULE_ORDER = {NOT_NULL: 1, UNIQUE: 2, BETWEEN: 3, MATCH: 4}
SAMPLE_SIZE = 20
NUMERIC_TYPES = ("bigint", "int", "smallint", "tinyint", "double", "float", "decimal", "boolean")


@dataclass(frozen=True)
class Rule:
    dataset_name: str
    column_name: str
    rule: str
    min: float | None = None
    max: float | None = None
    regex: str | None = None


def collect_rules(rules: DataFrame, dataset_names=None) -> list[Rule]:
    """The rule suite as driver-side objects (a few rows per column)."""
    if dataset_names is not None:
        rules = rules.where(F.col("dataset_name").isin(*dataset_names))
    out = []
    for r in rules.select("dataset_name", "column_name", "rule", "min", "max", "regex").collect():
        out.append(Rule(r["dataset_name"], r["column_name"], r["rule"], r["min"], r["max"], r["regex"]))
    return sorted(out, key=lambda x: (x.dataset_name, x.column_name, RULE_ORDER.get(x.rule, 9), x.rule))


# Spark's form of patterns that ran before: a stream checks the same ones in every batch.
_TRIED: dict[str, str] = {}


def _java_patterns(spark: SparkSession, rules: list[Rule]) -> tuple[dict[str, str], dict[str, str]]:
    """Spark's form of each distinct pattern, and an error for each pattern
    that cannot run, found by trying it on one row."""
    usable, broken = {}, {}
    for regex in sorted({r.regex for r in rules if r.rule == MATCH and r.regex is not None}):
        try:
            if regex not in _TRIED:
                java = to_java_regex(regex)
                spark.sql("SELECT '' RLIKE :java", {"java": java}).collect()
                _TRIED[regex] = java
            usable[regex] = _TRIED[regex]
        except (re.error, PySparkException, Py4JJavaError) as problem:
            broken[regex] = f"invalid pattern {regex}"
            if isinstance(problem, re.error):
                broken[regex] += f": {problem}"
    return usable, broken


def _error(rule: Rule, df: DataFrame, types: dict[str, str], broken: dict[str, str]) -> str | None:
    if rule.column_name not in df.columns:
        return f"column {rule.column_name} does not exist in {rule.dataset_name}"
    stored = df.schema[rule.column_name].dataType
    if rule.rule == BETWEEN:
        if rule.min is None and rule.max is None:
            return "range rule has neither a minimum nor a maximum"
        kind = types.get(rule.column_name, "string") if isinstance(stored, StringType) else stored.simpleString()
        if kind.split("(")[0] not in NUMERIC_TYPES:
            return f"range rule on column {rule.column_name} of type {kind}, which is not numeric"
    elif rule.rule == MATCH:
        if rule.regex is None:
            return "pattern rule has no pattern"
        if not isinstance(stored, StringType):
            return f"pattern rule on column {rule.column_name} of type {stored.simpleString()}, which is not text"
        return broken.get(rule.regex)
    elif rule.rule not in (NOT_NULL, UNIQUE):
        return f"unknown rule {rule.rule}"
    return None


def columns_to_type(df: DataFrame, dataset_name: str, rules: list[Rule]) -> list[str]:
    """Text columns that some rule may have to read as numbers: ranges test
    them, and samples of repeated values list them in that order."""
    named = {r.column_name for r in rules if r.dataset_name == dataset_name and r.rule in (BETWEEN, UNIQUE)}
    return [f.name for f in df.schema.fields if f.name in named and isinstance(f.dataType, StringType)]


def _cell(df: DataFrame, name: str, number: int, kind: str) -> str:
    """SQL text of one cell: its column's number, the stored value as text
    (null tokens are null), and the number that ranges and order go by."""
    value = quote_name(name)
    stored = df.schema[name].dataType
    if isinstance(stored, StringType):
        value = sql_without_token(value)
        if kind == "boolean":
            trues = ", ".join(quote_text(t) for t in TRUE_TEXTS)
            num = f"CAST({value} IN ({trues}) AS DOUBLE)"
        elif kind in NUMERIC_TYPES:
            num = f"CASE WHEN {value} RLIKE {quote_text(DECIMAL_TEXT)} THEN try_cast({value} AS DOUBLE) END"
        else:
            num = "CAST(NULL AS DOUBLE)"
    elif isinstance(stored, TimestampType):
        # Two instants may share a local text when clocks go back.
        num = f"CAST(unix_micros({value}) AS DOUBLE)"
    elif stored.simpleString().split("(")[0] in NUMERIC_TYPES:
        if isinstance(stored, (FloatType, DoubleType)):
            value = f"({value} + CAST(0 AS {stored.simpleString()}))"  # 0.0 and -0.0 are one value
        num = f"CAST({value} AS DOUBLE)"
    else:
        num = "CAST(NULL AS DOUBLE)"
    return f"named_struct('cell', {number}, 'text', CAST({value} AS STRING), 'num', {num})"


def _violations(low: str, high: str, matches: str) -> dict[str, str]:
    """SQL text that tells, by rule, whether a counted value violates it."""
    return {
        NOT_NULL: "text IS NULL",
        UNIQUE: "text IS NOT NULL AND n > 1",
        BETWEEN: f"text IS NOT NULL AND (coalesce(num < {low}, false) OR coalesce(num > {high}, false))",
        MATCH: f"text IS NOT NULL AND NOT {matches}",
    }


def _results(
    tables: dict[str, DataFrame], rules: list[Rule], types: dict[str, dict[str, str]], group_cols: tuple[str, ...]
) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    rules = [r for r in rules if r.dataset_name in tables]
    patterns, broken = _java_patterns(spark, rules)
    groups = [quote_name(g) for g in group_cols]
    suite, values = [], None
    cells_before = 0
    for name, df in tables.items():
        kinds = types.get(name, {})
        # The first cell of a row only tells that its group has rows.
        rows_cell = cells_before
        number: dict[str, int] = {}
        for r in (r for r in rules if r.dataset_name == name):
            error = _error(r, df, kinds, broken)
            cell = None if error else number.setdefault(r.column_name, rows_cell + 1 + len(number))
            suite.append((len(suite), rows_cell, cell, name, r.column_name, r.rule, r.min, r.max, r.regex, error))
        cells = [f"named_struct('cell', {rows_cell}, 'text', CAST(NULL AS STRING), 'num', CAST(NULL AS DOUBLE))"]
        cells += [_cell(df, column, k, kinds.get(column, "string")) for column, k in number.items()]
        part = df.selectExpr(*groups, f"inline(array({', '.join(cells)}))")
        values = part if values is None else values.unionByName(part)
        cells_before += len(cells)
    suite = F.broadcast(
        spark.createDataFrame(
            suite,
            "i int, rows_cell int, cell int, dataset_name string, column_name string, rule string, "
            "min double, max double, regex string, error string",
        )
    )

    # Counts and samples both read the counted values: keep them, so that the
    # tables are scanned once.
    shared_root(spark)
    values = values.groupBy(*group_cols, "cell", "text", "num").agg(F.count("*").alias("n")).checkpoint()
    matches = " ".join(f"WHEN {quote_text(p)} THEN text RLIKE {quote_text(java)}" for p, java in patterns.items())
    violations = _violations("min", "max", f"CASE regex {matches} END")
    if not patterns:
        del violations[MATCH]
    whens = " ".join(f"WHEN '{rule}' THEN {sql}" for rule, sql in violations.items())
    violation = f"CASE rule {whens} END"
    judged = values.join(suite, "cell").select(
        *group_cols, "i", "rule", "text", F.when(F.col("rule") != MATCH, F.col("num")).alias("num"), "n",
        F.expr(violation).alias("bad"),
    )
    keys = [*group_cols, "i"]
    counts = judged.groupBy(*keys).agg(
        F.sum("n").alias("elements"),
        F.sum(F.when(F.col("text").isNull(), F.col("n"))).alias("missing"),
        F.sum(F.when(F.col("bad"), F.col("n"))).alias("unexpected"),
    )
    smallest = Window.partitionBy(*keys).orderBy(F.col("num").asc_nulls_first(), "text")
    samples = (
        judged.where(F.col("bad") & (F.col("rule") != NOT_NULL))
        .withColumn("rn", F.row_number().over(smallest))
        .where(F.col("rn") <= SAMPLE_SIZE)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct("rn", "text"))).alias("s"))
        .select(*keys, F.col("s.text").alias("sample"))
    )
    expected = suite
    if group_cols:
        present = values.select(*group_cols, F.col("cell").alias("rows_cell"))
        expected = present.join(suite, "rows_cell")
    joined = _left_join(_left_join(expected, counts, keys), samples, keys)

    return _outcomes(joined, group_cols)


def _outcomes(counted: DataFrame, group_cols: tuple[str, ...]) -> DataFrame:
    """The result of each rule from its counts, its sample and its error."""

    def count(name: str):
        """Rows without a value of that kind count 0; rules with an error have no counts."""
        return F.when(F.col("error").isNull(), F.coalesce(F.col(name), F.lit(0)))

    base = F.when(F.col("rule") == NOT_NULL, F.col("element_count")).otherwise(
        F.col("element_count") - F.col("missing_count")
    )
    return counted.select(
        *group_cols,
        "dataset_name",
        "column_name",
        "rule",
        count("elements").alias("element_count"),
        count("missing").alias("missing_count"),
        count("unexpected").alias("unexpected_count"),
        F.coalesce("sample", F.array().cast("array<string>")).alias("sample"),
        "error",
    ).select(
        *group_cols,
        "dataset_name",
        "column_name",
        "rule",
        (F.col("error").isNull() & (F.col("unexpected_count") == 0)).alias("success"),
        "element_count",
        "missing_count",
        "unexpected_count",
        ratio(F.col("unexpected_count") * 100.0, base).alias("unexpected_percent"),
        "sample",
        "error",
    )


def _left_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on keys that may be null, as for rows without a source file."""
    right = right.withColumnsRenamed({k: f"__{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
    return left.join(right, same, "left").drop(*(f"__{k}" for k in keys))


def validate_table(
    df: DataFrame,
    dataset_name: str,
    rules: list[Rule],
    types: dict[str, str],
    group_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Results of ``rules`` on ``df``, one row per rule (per group).

    ``types`` are the inferred types of the text columns that
    :func:`columns_to_type` names; a text column without one is no number.
    """
    return _results({dataset_name: df}, rules, {dataset_name: types}, tuple(group_cols))


def _literal(value: float | str | None, kind: str) -> str:
    return f"CAST({'NULL' if value is None else quote_text(str(value))} AS {kind})"


def validate_groups(df: DataFrame, dataset_name: str, rules: list[Rule], group_col: str) -> DataFrame:
    """Results of ``rules`` on each group of rows, such as each landing file, as
    on a table of its own: a text column is numeric in those groups in which all
    its values are.

    Types, counts and samples come from one query over the values counted once,
    so that many small tables cost little more than reading them.
    """
    rules = [r for r in rules if r.dataset_name == dataset_name]
    if not rules:
        return validate_table(df, dataset_name, rules, {}, (group_col,))
    patterns, broken = _java_patterns(df.sparkSession, rules)
    # Any text column may turn out to be numeric.
    texts = {c: "double" for c in columns_to_type(df, dataset_name, rules) if c != group_col}
    number: dict[str, int] = {}
    checks: dict[int, list[tuple[int, Rule]]] = {}
    suite = []
    for i, r in enumerate(rules):
        error = _error(r, df, texts, broken)
        # Rules that cannot run hang on cell 0, which every row has.
        cell = 0 if error else number.setdefault(r.column_name, len(number) + 1)
        checks.setdefault(cell, []).append((i, r))
        suite.append(
            f"named_struct('column_name', {quote_text(r.column_name)}, 'rule', {quote_text(r.rule)}, "
            f"'error', {_literal(error, 'STRING')}, 'error_if_mixed', {_literal(_error(r, df, {}, broken), 'STRING')})"
        )
    cells = [_cell(df, column, k, "string") for column, k in number.items()]
    if 0 in checks:
        cells.append("named_struct('cell', 0, 'text', CAST(NULL AS STRING), 'num', CAST(NULL AS DOUBLE))")
    group = quote_name(group_col)
    values = df.selectExpr(group, f"inline(array({', '.join(cells)}))")
    values = values.groupBy(group_col, "cell", "text", "num").agg(F.count("*").alias("n"))

    def by_cell(sql: dict[int, str]) -> str:
        return f"CASE cell {' '.join(f'WHEN {cell} THEN {then}' for cell, then in sql.items())} END" if sql else "NULL"

    def arrays(structs: dict[int, list[str]]) -> dict[int, str]:
        return {cell: f"array({', '.join(some)})" for cell, some in structs.items() if some}

    # What a text reads as: 1 a number, 2 a truth value, 3 neither.
    trues, truths = (", ".join(map(quote_text, t)) for t in (TRUE_TEXTS, TRUE_TEXTS + FALSE_TEXTS))
    shape = (
        f"CASE WHEN text IS NULL THEN NULL WHEN text RLIKE {quote_text(DECIMAL_TEXT)} THEN 1 "
        f"WHEN text IN ({truths}) THEN 2 ELSE 3 END"
    )
    num = f"CASE shape WHEN 1 THEN try_cast(text AS DOUBLE) WHEN 2 THEN CAST(text IN ({trues}) AS DOUBLE) ELSE num END"
    # Column bad<k> judges by the k-th rule of the value's column.
    bad: list[dict[int, str]] = [{} for _ in range(max(map(len, checks.values())))]
    for cell in number.values():
        for k, (_, r) in enumerate(checks[cell]):
            matches = f"text RLIKE {quote_text(patterns[r.regex])}" if r.rule == MATCH else "NULL"
            bad[k][cell] = _violations(_literal(r.min, "DOUBLE"), _literal(r.max, "DOUBLE"), matches)[r.rule]
    judged = (
        values.selectExpr("*", f"CAST({by_cell({number[c]: shape for c in texts if c in number})} AS INT) AS shape")
        .selectExpr(group, "cell", "text", "n", "shape", f"{num} AS num")
        .selectExpr("*", *(f"CAST({by_cell(sql)} AS BOOLEAN) AS bad{k}" for k, sql in enumerate(bad)))
    )
    counted = {
        cell: [f"named_struct('i', {i}, 'unexpected', unexpected{k})" for k, (i, _) in enumerate(held)] for cell, held in checks.items()
    }
    counts = (
        judged.groupBy(group_col, "cell")
        .agg(
            F.expr("sum(n) AS elements"),
            F.expr("sum(CASE WHEN text IS NULL THEN n END) AS missing"),
            F.expr("coalesce(max(shape) = 3 OR min(shape) < max(shape), false) AS mixed"),
            *(F.expr(f"sum(CASE WHEN bad{k} THEN n END) AS unexpected{k}") for k in range(len(bad))),
        )
        .selectExpr(group, "elements", "missing", "mixed", f"inline_outer({by_cell(arrays(counted))})")
    )

    def candidates(k: int, i: int, r: Rule) -> list[str]:
        """A bad value's places in the sample of a rule. Repeated texts are listed
        as numbers or as texts, which depends on all values of the group."""
        orders = {"NULL": "NULL" if r.rule == MATCH else "num"}
        if r.rule == UNIQUE and r.column_name in texts:
            orders = {"false": "num", "true": "NULL"}
        return [
            f"CASE WHEN bad{k} THEN named_struct('i', {i}, 'as_text', CAST({as_text} AS BOOLEAN), 'place', CAST({place} AS DOUBLE)) END"
            for as_text, place in orders.items()
        ]

    sampled = {
        cell: [c for k, (i, r) in enumerate(checks[cell]) if r.rule != NOT_NULL for c in candidates(k, i, r)] for cell in number.values()
    }
    found = counts.selectExpr("*", "CAST(NULL AS STRUCT<rn: INT, text: STRING, as_text: BOOLEAN>) AS s")
    if any(sampled.values()):
        samples = (
            judged.selectExpr(group, "text", f"inline_outer({by_cell(arrays(sampled))})")
            .where("i IS NOT NULL")  # after inline: both branches then share the counted values
            .selectExpr("*", f"row_number() OVER (PARTITION BY i, as_text, {group} ORDER BY place ASC NULLS FIRST, text) AS rn")
            .where(f"rn <= {SAMPLE_SIZE}")
            .selectExpr(group, "i", "named_struct('rn', rn, 'text', text, 'as_text', as_text) AS s")
        )
        found = counts.unionByName(samples, allowMissingColumns=True)
    found = (
        found.groupBy(group_col, "i")
        .agg(*(F.expr(f"max({c}) AS {c}") for c in ("elements", "missing", "unexpected", "mixed")), F.expr("sort_array(collect_list(s)) AS s"))
        .selectExpr("*", f"array({', '.join(suite)})[i] AS r")
        .selectExpr("*", "CASE WHEN mixed THEN r.error_if_mixed ELSE r.error END AS error")
        .selectExpr(
            group, f"{quote_text(dataset_name)} AS dataset_name", "r.column_name", "r.rule", "elements", "missing", "unexpected", "error",
            "CASE WHEN error IS NULL THEN transform(filter(s, x -> x.as_text IS NULL OR x.as_text = mixed), x -> x.text) END AS sample",
        )
    )
    return _outcomes(found, (group_col,))


def validate_tables(
    tables: dict[str, DataFrame],
    rules: list[Rule],
    types: dict[str, dict[str, str]],
    group_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Results for every rule whose dataset is among ``tables``: one scan
    per table, then one shared pipeline for counts and samples."""
    checked = {name: df for name, df in tables.items() if any(r.dataset_name == name for r in rules)}
    return _results(checked or tables, rules, types, tuple(group_cols))


def summarize(results: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Per dataset: rules evaluated, passed, failed and the pass share."""
    return (
        results.groupBy(*group_cols, "dataset_name")
        .agg(
            F.count(F.lit(1)).alias("evaluated"),
            F.count_if(F.col("success")).alias("successful"),
        )
        .select(
            *group_cols,
            "dataset_name",
            (F.col("evaluated") == F.col("successful")).alias("success"),
            "evaluated",
            "successful",
            (F.col("evaluated") - F.col("successful")).alias("unsuccessful"),
            ratio(F.col("successful") * 100.0, F.col("evaluated")).alias("success_percent"),
        )
    )
