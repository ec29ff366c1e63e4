"""CSV export, and reading exports back as text.

Delivered files are scanned by :mod:`lendwise.sources.csv_records`, which
splits large files and infers types as the catalog does.

Quotes are escaped by doubling them, so backslashes are ordinary
characters, and the writer keeps the spaces around values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Every column as text; an empty unquoted cell is null."""
    return spark.read.options(**_CSV_OPTIONS).option("inferSchema", "false").csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write with a header row, replacing the folder; no row index.

    Doubles are written as Spark prints them; strings keep commas, quotes,
    backslashes, tabs, line breaks and surrounding spaces.
    """
    (
        df.write.mode("overwrite")
        .options(**_CSV_OPTIONS)
        .option("quoteAll", "false")
        .csv(path)
    )


def write_csv_file(df: DataFrame, path: str, order: list[str]) -> None:
    """Write a small table as one CSV file with its rows in order, replacing
    the folder; a table without rows leaves a header."""
    write_csv(df.repartition(1).sortWithinPartitions(*order), path)


def as_text(df: DataFrame) -> DataFrame:
    """Every column cast to text (the shape a CSV read gives back)."""
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
