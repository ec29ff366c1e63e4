"""Running sums over groups too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.session import shared_root


def running_sum(df: DataFrame, keys: list[str], order: str, value: str, name: str) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over the rows of the same keys
    up to this one, by ``order`` (no two rows of one key may share it).

    Rows are dealt to tasks by ranges of (keys, order); each task sums its own
    and what the ranges before it hold is added, one number per key and range.
    """
    shared_root(df.sparkSession)
    dealt = df.repartitionByRange(*keys, order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy(*keys, "_range").agg(F.sum(value).alias("_sum"))
    before = before.select(*keys, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    here = Window.partitionBy(*keys, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = dealt.withColumn("_here", F.sum(value).over(here)).join(before, [*keys, "_range"])
    return summed.withColumn(name, F.col("_here") + F.col("_before")).select(*df.columns, name)
