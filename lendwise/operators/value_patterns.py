"""Text patterns learned from a column's own values.

A value's shape is its text with each run of digits, of capitals and of small
letters replaced by one character. A column keeps its most frequent shapes until
they cover most of its values; ordinary values fit them and odd ones stand out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.tokens import string_columns, without_token

COVERED = 0.95
# Columns with more shapes than these are free text and get no pattern.
MOST_SHAPES = 20
COLUMN = ["dataset_name", "column_name"]


def shape(text: Column) -> Column:
    for letters, one in (("0-9", "9"), ("A-Z", "A"), ("a-z", "a")):
        text = F.regexp_replace(text, f"[{letters}]+", one)
    return text


def shape_pattern(shaped: Column) -> Column:
    """The regular expression that texts of exactly this shape match."""
    runs = F.create_map(*(F.lit(x) for x in ("9", "[0-9]+", "A", "[A-Z]+", "a", "[a-z]+")))
    escaped = F.transform(
        F.split(shaped, ""), lambda c: F.coalesce(F.try_element_at(runs, c), F.when(c.rlike(r"^[!-/:-@\[-`{-~]$"), F.concat(F.lit("\\"), c)), c)
    )
    return F.array_join(escaped, "")


def column_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """dataset_name, column_name, shape, n of every text column; null tokens
    count with a null shape."""
    every = None
    for name, df in tables.items():
        cells = [F.struct(F.lit(c).alias("column_name"), without_token(F.col(f"`{c}`")).alias("value")) for c in string_columns(df)]
        if not cells:
            continue
        # Repeated values are counted before their shape is taken.
        counted = df.select(F.inline(F.array(*cells))).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        counted = counted.groupBy(F.lit(name).alias("dataset_name"), "column_name", shape(F.col("value")).alias("shape")).agg(F.sum("n").alias("n"))
        every = counted if every is None else every.unionByName(counted)
    return every


def learned_patterns(shapes: DataFrame) -> DataFrame:
    """dataset_name, column_name, pattern, shapes, accepted, rejected from
    :func:`column_shapes` (read several times: store it first).

    The cut is found among the distinct frequencies of a column's shapes, which
    are few even where almost every value has a shape of its own."""
    n = F.col("n")
    levels = shapes.where("shape IS NOT NULL").groupBy(*COLUMN, "n").agg(F.count(F.lit(1)).alias("same"))
    down = Window.partitionBy(*COLUMN).orderBy(F.desc("n"))
    held = n * F.col("same")
    levels = levels.withColumns(
        {
            "above": F.coalesce(F.sum(held).over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
            "shapes_above": F.coalesce(F.sum("same").over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
            "total": F.sum(held).over(Window.partitionBy(*COLUMN)),
        }
    )
    # 95 percent in whole numbers, so that exact hits count as covered.
    needed = F.expr(f"(total * {round(COVERED * 100)} + 99) DIV 100")
    last = levels.withColumn("needed", needed).where("above < needed AND above + n * same >= needed")
    last = last.withColumn("more", F.expr("(needed - above + n - 1) DIV n")).select(
        *COLUMN, "total", F.col("n").alias("least"), (F.col("shapes_above") + F.col("more")).alias("shapes"), (F.col("above") + F.col("more") * n).alias("accepted")
    )
    few = last.where(F.col("shapes") <= MOST_SHAPES)
    best = Window.partitionBy(*COLUMN).orderBy(F.desc("n"), "shape")
    ranked = shapes.where("shape IS NOT NULL").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= MOST_SHAPES)
    kept = ranked.join(few, COLUMN).where("rank <= shapes").groupBy(*COLUMN).agg(F.sort_array(F.collect_list(shape_pattern(F.col("shape")))).alias("each"))
    pattern = F.concat(F.lit("^(?:"), F.array_join("each", "|"), F.lit(r")\Z"))
    columns = shapes.select(*COLUMN).distinct()
    zero = F.lit(0).cast("long")
    return columns.join(last, COLUMN, "left").join(kept, COLUMN, "left").select(
        *COLUMN,
        pattern.alias("pattern"),
        F.coalesce("shapes", zero).alias("shapes"),
        F.coalesce("accepted", zero).alias("accepted"),
        F.coalesce(F.col("total") - F.col("accepted"), zero).alias("rejected"),
    )
