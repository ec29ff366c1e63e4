"""Records of delivered CSV files that a table holds whole, one file a row."""

from __future__ import annotations

import csv
import io
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.numbers import parse_decimal
from lendwise.functions.tokens import without_token

# Columns that delivered loan files may have.
LOAN_FILE_COLUMNS = (
    "loan_id",
    "customer_id",
    "loan_status",
    "loan_amount",
    "term",
    "int_rate",
    "pymnt_plan",
    "purpose",
    "issue_year",
    "issue_d",
    "notes",
    "channel",
)
_RECORDS_A_BATCH = 10_000
# Blank lines, then the first record without its line break.
_HEADER = r'^[\r\n]*+((?:[^"\n]++|"[^"]*+")*+)'


def store_files(files: DataFrame, folder: str) -> None:
    """Put the files (dataset_name, path, content) into storage as CSV,
    replacing those of an earlier run.

    Deliveries are many and small: those of a dataset that have the same header
    are stored behind each other in one file. A file whose quotes do not pair up
    stays alone, so that it cannot spoil others."""
    content = F.coalesce("content", F.lit(""))
    unpaired = (F.length(content) - F.length(F.replace(content, F.lit('"'), F.lit("")))) % 2 == 1
    kind = F.md5(F.concat_ws("\n", F.regexp_extract(content, _HEADER, 1), F.when(unpaired, F.col("path"))))
    place = ["dataset_name", "header", "part"]
    parts = files.select(
        F.coalesce("dataset_name", F.lit("")).alias("dataset_name"), F.coalesce(kind, F.lit("")).alias("header"), F.spark_partition_id().alias("part"), "path", content.alias("value")
    )
    first = F.row_number().over(Window.partitionBy(*place).orderBy("path")) == 1
    records = F.substr("value", F.length(F.regexp_extract("value", _HEADER, 0)) + 2)
    (
        parts.withColumn("first", first)
        .sortWithinPartitions(*place, F.desc("first"))
        .select(*place, F.when(F.col("first"), F.col("value")).otherwise(records).alias("value"))
        .write.mode("overwrite")
        .partitionBy(*place)
        .text(folder)
    )


def file_records(files: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Every record of every file (path, delivered_at, content) as text.

    A header stands for the column it equals once trimmed, lower-cased and
    with spaces turned into underscores. Columns that a file lacks are null.
    Records stream out of a file in batches.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            for i, content in enumerate(batch.column("content")):
                rows = csv.reader(io.StringIO(content.as_py() or "", newline=""))
                header = [name.strip().lower().replace(" ", "_") for name in next(rows, [])]
                places = [header.index(c) if c in header else None for c in columns]
                records = (row for row in rows if row)
                while some := list(itertools.islice(records, _RECORDS_A_BATCH)):
                    file = batch.select(["path", "delivered_at"]).take(pa.array([i] * len(some)))
                    cells = [
                        pa.array([row[p] if p is not None and p < len(row) else None for row in some], pa.string()) for p in places
                    ]
                    yield pa.RecordBatch.from_arrays([*file.columns, *cells], ["path", "delivered_at", *columns])

    fields = ", ".join(f"{c} string" for c in columns)
    return files.select("path", "delivered_at", "content").mapInArrow(read, f"path string, delivered_at timestamp, {fields}")


def file_cells(files: DataFrame) -> DataFrame:
    """Every cell of every file as (path, column_name, value, n) with n = 1,
    and a row with n = 0 and no value for each header column, so that files
    without records keep their columns.

    Column names stay as written; of columns with one name the first counts.
    Blank lines are no records, and cells that a short record lacks are null.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                rows = csv.reader(io.StringIO(content.as_py() or "", newline=""))
                places: dict[str, int] = {}
                for place, name in enumerate(next(rows, [])):
                    places.setdefault(name, place)
                records = (row for row in rows if row)
                some: list[list[str]] = []
                n = 0
                while places and (n == 0 or some):
                    for name, place in places.items():
                        values = [row[place] if place < len(row) else None for row in some] if n else [None]
                        columns = [[path] * len(values), [name] * len(values), values]
                        yield pa.RecordBatch.from_arrays(
                            [*(pa.array(x, pa.string()) for x in columns), pa.array([n] * len(values), pa.int64())],
                            ["path", "column_name", "value", "n"],
                        )
                    n = 1
                    some = list(itertools.islice(records, _RECORDS_A_BATCH))

    return files.select("path", "content").mapInArrow(read, "path string, column_name string, value string, n long")


def delivered_loans(files: DataFrame) -> DataFrame:
    """One typed row per record of the delivered loan files, with null tokens
    as null; ids and all other texts stay as delivered."""
    records = file_records(files.where("dataset_name = 'loan_data'"), LOAN_FILE_COLUMNS)
    numbers = ("loan_amount", "issue_year")
    cells = {c: without_token(F.col(c)) for c in LOAN_FILE_COLUMNS}
    return records.select(
        *[(parse_decimal(cell) if c in numbers else cell).alias(c) for c, cell in cells.items()],
        F.col("path").alias("source_file"),
        F.col("delivered_at").alias("landed_at"),
    )
