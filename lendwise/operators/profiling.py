"""Column profiles and type inference.

One aggregate per table computes, for every column at once, its null count,
distinct count and the facts that decide its type, so a table is scanned
once no matter how many columns it has. The one-row result is unpivoted
into one row per column.

Types follow the project's CSV scan. For a text column, after null tokens
become null: bigint if every value is an optional sign and ASCII digits;
else double if every value is plain numeric text; else boolean if every
value is a spelling of true or false; else string. A column with no value
left is double. Other columns keep their stored type. The catalog records
a portable name for each type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType, NumericType, StringType, TimestampType

from lendwise.functions.numbers import (
    DECIMAL_TEXT,
    FALSE_TEXTS,
    INTEGER_TEXT,
    TRUE_TEXTS,
    parse_boolean,
    parse_decimal,
    parse_integer,
)
from lendwise.functions.sqltext import quote_name, quote_text
from lendwise.functions.sqltext import without_token as sqltext_without_token
from lendwise.functions.tokens import without_token

# Portable catalog names of Spark type names; anything else is TEXT.
CATALOG_TYPE_NAMES = {
    "bigint": "INTEGER",
    "int": "INTEGER",
    "double": "FLOAT",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "timestamp": "TIMESTAMP",
}
_TRUE_SQL = ", ".join(quote_text(t) for t in TRUE_TEXTS)
_FALSE_SQL = ", ".join(quote_text(t) for t in FALSE_TEXTS)
NUMERIC_INFERRED = ("bigint", "int", "double", "boolean")
NUMERIC_STORED = ("tinyint", "smallint", "int", "bigint", "float", "double", "boolean")

PROFILE_COLUMNS = [
    "dataset_name",
    "column_name",
    "ordinal",
    "stored_type",
    "inferred_type",
    "catalog_type",
    "row_count",
    "null_count",
    "distinct_count",
    "nullable",
    "uniqueness",
    "min_value",
    "max_value",
]


def catalog_type(inferred: Column) -> Column:
    expr = F.lit("TEXT")
    for spark_name, portable in reversed(list(CATALOG_TYPE_NAMES.items())):
        expr = F.when(inferred == spark_name, portable).otherwise(expr)
    return expr


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _column_aggregates(i: int, field) -> list[str]:
    """SQL text of the per-column aggregates over the projected cell ``__v<i>``."""
    v = f"__v{i}"
    dt = field.dataType
    if isinstance(dt, StringType):
        truth = f"CASE WHEN {v} IN ({_TRUE_SQL}) THEN 1.0D WHEN {v} IN ({_FALSE_SQL}) THEN 0.0D END"
        number = f"CASE WHEN {v} RLIKE {quote_text(DECIMAL_TEXT)} THEN try_cast({v} AS DOUBLE) END"
        return [
            f"count_if({v} IS NULL) AS n{i}",
            f"count_if({v} IS NOT NULL AND NOT {v} RLIKE {quote_text(INTEGER_TEXT)}) AS ni{i}",
            f"count_if({v} IS NOT NULL AND NOT {v} RLIKE {quote_text(DECIMAL_TEXT)}) AS nd{i}",
            f"count_if({v} IS NOT NULL AND NOT {v} IN ({_TRUE_SQL}, {_FALSE_SQL})) AS nb{i}",
            f"min({number}) AS lo{i}",
            f"max({number}) AS hi{i}",
            f"min({truth}) AS blo{i}",
            f"max({truth}) AS bhi{i}",
        ]
    if isinstance(dt, (NumericType, BooleanType)):
        return [
            f"count_if({v} IS NULL) AS n{i}",
            f"min(CAST({v} AS DOUBLE)) AS lo{i}",
            f"max(CAST({v} AS DOUBLE)) AS hi{i}",
        ]
    return [f"count_if({v} IS NULL) AS n{i}"]


def _cells_projection(fields) -> list[str]:
    """SQL text projecting each column to its cell ``__v<i>``: null tokens
    of text columns become null."""
    out = []
    for i, f in enumerate(fields):
        name = quote_name(f.name)
        expr = sqltext_without_token(name) if isinstance(f.dataType, StringType) else name
        out.append(f"{expr} AS __v{i}")
    return out


def _cell(field) -> Column:
    c = _q(field.name)
    return without_token(c) if isinstance(field.dataType, StringType) else c


def _cell_text(field) -> Column:
    """The cell as text that differs wherever the values do: two instants may
    share a local text when clocks go back."""
    c = F.unix_micros(_q(field.name)) if isinstance(field.dataType, TimestampType) else _cell(field)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        c = c + F.lit(0).cast(field.dataType)  # 0.0 and -0.0 are one value
    return c.cast("string")


def distinct_counts(df: DataFrame, exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """ordinal, distinct_count: distinct non-null values of every column.

    The table is unpivoted into (ordinal, value-as-text) cells. Exact counts
    take one distinct over the cells, whose partial aggregation collapses
    repeated values (hot values included) before the shuffle; approximate
    counts keep one HyperLogLog++ sketch per column instead.
    """
    cells = F.array(
        *[F.struct(F.lit(i + 1).alias("ordinal"), _cell_text(f).alias("value")) for i, f in enumerate(df.schema.fields)]
    )
    unpivoted = df.select(F.inline(cells)).where(F.col("value").isNotNull())
    if exact:
        return unpivoted.distinct().groupBy("ordinal").agg(F.count(F.lit(1)).alias("distinct_count"))
    return unpivoted.groupBy("ordinal").agg(F.approx_count_distinct("value", rsd).alias("distinct_count"))


def _column_stats(i: int, field, dataset_name: str, cols: set[str]) -> str:
    """SQL text of a struct of raw facts about one column."""

    def stat(name: str, kind: str) -> str:
        return name if name in cols else f"CAST(NULL AS {kind})"

    dt = field.dataType
    return (
        "named_struct("
        f"'dataset_name', {quote_text(dataset_name)}, "
        f"'column_name', {quote_text(field.name)}, "
        f"'ordinal', {i + 1}, "
        f"'stored_type', {quote_text(dt.simpleString())}, "
        f"'is_text', {'true' if isinstance(dt, StringType) else 'false'}, "
        "'row_count', rows, "
        f"'null_count', n{i}, "
        f"'not_integer', {stat(f'ni{i}', 'BIGINT')}, "
        f"'not_decimal', {stat(f'nd{i}', 'BIGINT')}, "
        f"'not_boolean', {stat(f'nb{i}', 'BIGINT')}, "
        f"'num_min', {stat(f'lo{i}', 'DOUBLE')}, "
        f"'num_max', {stat(f'hi{i}', 'DOUBLE')}, "
        f"'bool_min', {stat(f'blo{i}', 'DOUBLE')}, "
        f"'bool_max', {stat(f'bhi{i}', 'DOUBLE')})"
    )


def _metadata(df: DataFrame, fields, dataset_name: str) -> DataFrame:
    """One row per column: ordinal, name, stored type, whether it is text."""
    rows = ", ".join(
        "named_struct("
        f"'dataset_name', {quote_text(dataset_name)}, 'column_name', {quote_text(f.name)}, 'ordinal', {i + 1}, "
        f"'stored_type', {quote_text(f.dataType.simpleString())}, "
        f"'is_text', {'true' if isinstance(f.dataType, StringType) else 'false'})"
        for i, f in enumerate(fields)
    )
    return df.sparkSession.range(1).selectExpr(f"inline(array({rows}))")


def _value_stats(df: DataFrame, fields) -> DataFrame:
    """Per column, from one pass over the table's cells grouped by value.

    Cells are unpivoted into (ordinal, value-as-text) and counted per
    distinct value; partial aggregation collapses repeated values (a hot
    value included) before the shuffle. Each distinct value is then
    classified once (integer text, decimal text, boolean text, parsed
    number), not once per row, and the classes roll up per column.
    """
    cells = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("ordinal"),
                F.lit(isinstance(f.dataType, StringType)).alias("is_text"),
                _cell_text(f).alias("value"),
            )
            for i, f in enumerate(fields)
        ]
    )
    per_value = df.select(F.inline(cells)).groupBy("ordinal", "is_text", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    present = v.isNotNull()
    number = F.when(F.col("is_text"), parse_decimal(v)).otherwise(v.try_cast("double"))
    truth = parse_boolean(v).cast("double")
    return per_value.groupBy("ordinal").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)).alias("null_count"),
        F.count_if(present).alias("distinct_count"),
        F.count_if(present & ~v.rlike(INTEGER_TEXT)).alias("not_integer"),
        F.count_if(present & ~v.rlike(DECIMAL_TEXT)).alias("not_decimal"),
        F.count_if(present & ~v.isin(*(TRUE_TEXTS + FALSE_TEXTS))).alias("not_boolean"),
        F.min(number).alias("num_min"),
        F.max(number).alias("num_max"),
        F.min(truth).alias("bool_min"),
        F.max(truth).alias("bool_max"),
    )


def profile_table(df: DataFrame, dataset_name: str, distinct: str | None = "exact", rsd: float = 0.01) -> DataFrame:
    """One row per column of ``df`` (see ``PROFILE_COLUMNS``).

    ``distinct`` is ``"exact"`` (count of distinct non-null values, text
    compared exactly; computed from the table's cells grouped by value),
    ``"approx"`` (HyperLogLog++ estimate with relative standard deviation
    ``rsd``) or ``None`` (skipped; one plain aggregate over the rows).
    Null tokens in text columns count as null.
    """
    fields = df.schema.fields
    if distinct == "exact":
        stats = _metadata(df, fields, dataset_name).join(_value_stats(df, fields), "ordinal", "left")
        # An empty table has no cells: its counts are 0.
        stats = stats.select(
            "dataset_name",
            "column_name",
            "ordinal",
            "stored_type",
            "is_text",
            *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("row_count", "null_count", "distinct_count")],
            "not_integer",
            "not_decimal",
            "not_boolean",
            F.when(~F.col("is_text") & (F.col("stored_type") == "boolean"), F.col("bool_min"))
            .otherwise(F.col("num_min"))
            .alias("num_min"),
            F.when(~F.col("is_text") & (F.col("stored_type") == "boolean"), F.col("bool_max"))
            .otherwise(F.col("num_max"))
            .alias("num_max"),
            "bool_min",
            "bool_max",
        )
    else:
        aggs = ["count(1) AS rows"]
        for i, field in enumerate(fields):
            aggs.extend(_column_aggregates(i, field))
        one_row = df.selectExpr(*_cells_projection(fields)).selectExpr(*aggs)
        cols = set(one_row.columns)
        structs = ", ".join(_column_stats(i, f, dataset_name, cols) for i, f in enumerate(fields))
        stats = one_row.selectExpr(f"inline(array({structs}))")
        if distinct == "approx":
            counts = distinct_counts(df, exact=False, rsd=rsd)
            stats = stats.join(counts, "ordinal", "left").withColumn(
                "distinct_count", F.coalesce(F.col("distinct_count"), F.lit(0))
            )
        else:
            stats = stats.withColumn("distinct_count", F.lit(None).cast("long"))
    inferred = (
        F.when(~F.col("is_text"), F.col("stored_type"))
        .when(F.col("row_count") - F.col("null_count") == 0, "double")
        .when(F.col("not_integer") == 0, "bigint")
        .when(F.col("not_decimal") == 0, "double")
        .when(F.col("not_boolean") == 0, "boolean")
        .otherwise("string")
    )
    typed = stats.withColumn("inferred_type", inferred)
    t = F.col("inferred_type")
    numeric_text = F.col("is_text") & t.isin("bigint", "double")
    bool_text = F.col("is_text") & (t == "boolean")
    numeric_stored = ~F.col("is_text") & F.col("stored_type").isin(*NUMERIC_STORED)
    lo = F.when(numeric_text | numeric_stored, F.col("num_min")).when(bool_text, F.col("bool_min"))
    hi = F.when(numeric_text | numeric_stored, F.col("num_max")).when(bool_text, F.col("bool_max"))
    nulls = F.col("null_count")
    return typed.select(
        "dataset_name",
        "column_name",
        "ordinal",
        "stored_type",
        "inferred_type",
        catalog_type(t).alias("catalog_type"),
        "row_count",
        "null_count",
        "distinct_count",
        (nulls > 0).alias("nullable"),
        (F.col("distinct_count") + F.when(nulls > 0, 1).otherwise(0) == F.col("row_count")).alias("uniqueness"),
        lo.alias("min_value"),
        hi.alias("max_value"),
    )


def profile_tables(tables: dict[str, DataFrame], distinct: str | None = "exact", rsd: float = 0.01) -> DataFrame:
    """Profiles of several tables, one row per (dataset_name, column_name)."""
    parts = [profile_table(df, name, distinct, rsd) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def inferred_types(tables: dict[str, DataFrame]) -> DataFrame:
    """dataset_name, column_name, inferred_type, catalog_type per column."""
    return profile_tables(tables, distinct=None).select(
        "dataset_name", "column_name", "inferred_type", "catalog_type"
    )


def infer_types_on_driver(df: DataFrame) -> dict[str, str]:
    """Inferred type name per column, collected (one small row per column)."""
    rows = profile_table(df, "_", distinct=None).select("column_name", "inferred_type").collect()
    return {r["column_name"]: r["inferred_type"] for r in rows}


def apply_inferred_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns to their inferred types (null tokens become null).

    Only meaningful with the types inferred from the same data, where every
    value parses.
    """
    out = []
    for field in df.schema.fields:
        c = _q(field.name)
        if isinstance(field.dataType, StringType):
            v = without_token(c)
            kind = types.get(field.name, "string")
            if kind == "bigint":
                v = parse_integer(v)
            elif kind == "double":
                v = parse_decimal(v)
            elif kind == "boolean":
                v = parse_boolean(v)
            out.append(v.alias(field.name))
        else:
            out.append(c)
    return df.select(*out)
