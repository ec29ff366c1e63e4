"""Columns that join tables, found from their values alone.

Every distinct value of every column is grouped once with the columns that have
it; each such group adds to the match counts of its pairs of columns. The groups
are as small as the number of columns, however often a value occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, FractionalType, IntegralType, StringType

LEAST_SHARE = 0.5


def _comparable(name: str, kind) -> Column | None:
    """The value as text that is equal where values are; None if the type is
    neither text nor number."""
    c = F.col(f"`{name}`")
    if isinstance(kind, StringType) or isinstance(kind, IntegralType):
        return c.cast("string")
    if isinstance(kind, FractionalType) and not isinstance(kind, BooleanType):
        c = c.cast("double")
        return F.when((c == F.floor(c)) & (F.abs(c) < 9e18), c.cast("long").cast("string")).otherwise(c.cast("string"))
    return None


def comparable_columns(tables: dict[str, DataFrame]) -> list[tuple[str, str, bool]]:
    """Table, name and whether it is text, of all text and number columns. A
    column's place in this list stands for it among the values: names would make
    up most of what is held and moved for each value."""
    return [
        (table, field.name, isinstance(field.dataType, StringType))
        for table, df in tables.items()
        for field in df.schema.fields
        if _comparable(field.name, field.dataType) is not None
    ]


def column_values(tables: dict[str, DataFrame]) -> DataFrame:
    """place (in :func:`comparable_columns`), value, n: the distinct non-null
    values of all text and number columns."""
    places = {(table, name): i for i, (table, name, _) in enumerate(comparable_columns(tables))}
    every = None
    for table, df in tables.items():
        cells = [
            F.struct(F.lit(places[table, field.name]).alias("place"), _comparable(field.name, field.dataType).alias("value"))
            for field in df.schema.fields
            if (table, field.name) in places
        ]
        if cells:
            counted = df.select(F.inline(F.array(*cells))).where("value IS NOT NULL").groupBy("place", "value").agg(F.count(F.lit(1)).alias("n"))
            every = counted if every is None else every.unionByName(counted)
    return every


def join_keys(values: DataFrame, columns: list[tuple[str, str, bool]], least: float = LEAST_SHARE) -> DataFrame:
    """Ordered pairs of columns of two tables, both text or both numbers, where
    at least that share of the first one's cells has its value in the second:
    from_table, from_column, to_table, to_column, match_share, to_unique_share."""
    named = values.sparkSession.createDataFrame([(i, (table, name)) for i, (table, name, _) in enumerate(columns)], "place int, name struct<table: string, column: string>")
    is_text = F.col("place").isin(*[i for i, (*_, text) in enumerate(columns) if text])
    totals = values.groupBy("place").agg(F.sum("n").alias("cells"), F.count(F.lit(1)).alias("distinct")).join(named, "place")
    having = values.groupBy(is_text.alias("is_text"), "value").agg(F.collect_list(F.struct("place", "n")).alias("columns")).where("size(columns) > 1")
    pairs = having.select(F.explode("columns").alias("a"), "columns").select("a", F.explode("columns").alias("b")).where("a.place <> b.place")
    matched = pairs.groupBy(F.col("a.place").alias("place"), F.col("b.place").alias("to")).agg(F.sum("a.n").alias("matched"))
    target = totals.select(F.col("place").alias("to"), F.col("name").alias("to_name"), (F.col("distinct") / F.col("cells")).alias("to_unique_share"))
    found = matched.join(totals, "place").join(target, "to").where("name.table <> to_name.table").withColumn("match_share", F.col("matched") / F.col("cells"))
    return found.where(F.col("match_share") >= least).select(
        F.col("name.table").alias("from_table"),
        F.col("name.column").alias("from_column"),
        F.col("to_name.table").alias("to_table"),
        F.col("to_name.column").alias("to_column"),
        "match_share",
        "to_unique_share",
    )
