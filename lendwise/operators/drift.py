"""Columns whose numbers are distributed differently from one delivery to the
next, such as rates that switch from fractions to percentages.

Two deliveries are compared by the greatest difference between their shares of
numbers up to any value (the two-sample Kolmogorov-Smirnov statistic). Counts
are multiplied out, so the sums are whole numbers and exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.numbers import parse_decimal
from lendwise.functions.tokens import without_token
from lendwise.operators.running import running_sum

# Samples of one distribution exceed this times sqrt(1/n + 1/m) in about one of
# a thousand comparisons.
CRITICAL = 1.95
# Identifiers always move.
LEFT_OUT = ("loan_id",)


def delivered_numbers(cells: DataFrame) -> DataFrame:
    """path, column_name, num, n: how often each number occurs in each column.
    Dollar and percent signs and commas in a text do not matter."""
    text = F.regexp_replace(without_token(F.col("value")), "[$%,]", "")
    counted = cells.where((F.col("n") > 0) & ~F.col("column_name").isin(*LEFT_OUT)).groupBy("path", "column_name", "value").agg(F.sum("n").alias("n"))
    numbers = counted.select("path", "column_name", (parse_decimal(text) + F.lit(0.0)).alias("num"), "n")
    return numbers.where("num IS NOT NULL").groupBy("path", "column_name", "num").agg(F.sum("n").alias("n"))


def delivery_drift(files: DataFrame, numbers: DataFrame) -> DataFrame:
    """Compare each file's columns with the dataset's latest earlier file that
    has numbers in a column of that name.

    ``files`` has path, dataset_name and delivered_at; ``numbers`` comes from
    :func:`delivered_numbers`. Returns path, dataset_name, column_name,
    previous_path, numbers, previous_numbers, shift and drifted."""
    order = Window.partitionBy("dataset_name", "column_name").orderBy("delivered_at", "path")
    totals = numbers.groupBy("path", "column_name").agg(F.sum("n").alias("numbers"))
    pairs = (
        totals.join(files.select("path", "dataset_name", "delivered_at"), "path")
        .withColumns({"previous_path": F.lag("path").over(order), "previous_numbers": F.lag("numbers").over(order)})
        .where("previous_path IS NOT NULL")
        .drop("delivered_at")
    )
    # A step up where the file has a number, a step down where the other has.
    up = pairs.join(numbers, ["path", "column_name"]).select("path", "column_name", "num", (F.col("n") * F.col("previous_numbers")).alias("step"))
    other = numbers.select(F.col("path").alias("previous_path"), "column_name", "num", "n")
    down = pairs.join(other, ["previous_path", "column_name"]).select("path", "column_name", "num", (-F.col("n") * F.col("numbers")).alias("step"))
    steps = up.unionByName(down).groupBy("path", "column_name", "num").agg(F.sum("step").alias("step"))
    apart = running_sum(steps, ["path", "column_name"], "num", "step", "apart")
    most = apart.groupBy("path", "column_name").agg(F.max(F.abs("apart")).alias("most"))
    shift = F.col("most") / (F.col("numbers").cast("double") * F.col("previous_numbers"))
    bound = CRITICAL * F.sqrt(1 / F.col("numbers") + 1 / F.col("previous_numbers"))
    return pairs.join(most, ["path", "column_name"]).select(
        "path", "dataset_name", "column_name", "previous_path", "numbers", "previous_numbers", shift.alias("shift"), (shift > bound).alias("drifted")
    )
