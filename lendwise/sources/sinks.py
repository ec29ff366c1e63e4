"""Sinks: replaced tables and validation history.

Writes raise on failure; nothing is swallowed, so a failed publish fails
the run instead of leaving stale output behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def replace_table(df: DataFrame, name: str, path: str, fmt: str = "parquet") -> None:
    """Publish ``df`` as table ``name`` stored at ``path``, replacing any
    earlier version wholly."""
    df.write.mode("overwrite").format(fmt).option("path", path).saveAsTable(name)


def replace_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Publish ``df`` as database table ``table``, replacing it wholly. The
    write runs in parallel, one connection per partition."""
    df.write.jdbc(url, table, mode="overwrite", properties=properties or {})


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path``, replacing what was there."""
    df.write.mode("overwrite").parquet(path)


def append_history(results: DataFrame, root: str, run_id: str, fmt: str = "parquet") -> None:
    """Add one validation run under ``dataset_name=<name>/run_id=<id>``.

    Partitions of other runs are never touched; writing the same run id
    again replaces only that run's partitions, so a retried write leaves
    no duplicate.
    """
    (
        results.withColumn("run_id", F.lit(run_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dataset_name", "run_id")
        .format(fmt)
        .save(root)
    )


def read_history(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Every run kept under ``root``; ``run_id`` and ``dataset_name`` come
    back from the partition folders."""
    return spark.read.format(fmt).option("basePath", root).load(root)
