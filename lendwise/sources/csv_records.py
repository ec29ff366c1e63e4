"""Scanning CSV files by byte ranges, quoted line breaks included.

A range of a file may start inside a quoted field, where a line break ends no
record. Two passes over the lines settle that without reading a file in one
task: the first counts quotes per range, and the number of quotes before a range
tells whether it starts inside a field (doubled quotes do not matter). The
second reads records; the pieces of a record that spans ranges are put together
afterwards, at most two pieces a range.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.functions.sqltext import quote_name, quote_text
from lendwise.functions.tokens import null_token_cells
from lendwise.operators.profiling import apply_inferred_types, infer_types_on_driver

_RECORDS_A_BATCH = 10_000
_SCHEMA = pa.schema(
    [("file", pa.string()), ("start", pa.int64()), ("piece", pa.int32()), ("header", pa.bool_()), ("cells", pa.list_(pa.string())), ("text", pa.string())]
)
_COLUMNS = "file string, start long, piece int, header boolean, cells array<string>, text string"
# Pieces: a whole record, the end or the middle of one, the start of one.
WHOLE, END, START = 0, 1, 2


def parsed(records: Iterable[str]) -> list[list[str]]:
    """Cells of records that are each one string, blank ones left out."""
    csv.field_size_limit(2**31 - 1)
    return [cells for cells in csv.reader(records) if cells]


def _rows(file: str, start: int, records: list[str], header: bool) -> pa.RecordBatch:
    cells = parsed(records)
    n = len(cells)
    first = [header and i == 0 for i in range(n)]
    columns = [[file] * n, [start] * n, [WHOLE] * n, first, cells, [None] * n]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, _SCHEMA.types, strict=True)], schema=_SCHEMA)


def _read(inside: set[tuple[str, int]]):
    """Records of each range, and what is left of records at its two ends."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place: tuple[str, int] | None = None
        opened = first = header = False  # in a quoted field; before the first record's end; before the header
        buffer: list[str] = []
        records: list[str] = []

        def piece(kind: int) -> pa.RecordBatch:
            row = [[place[0]], [place[1]], [kind], [header], [None], ["\n".join(buffer)]]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(row, _SCHEMA.types, strict=True)], schema=_SCHEMA)

        def rest() -> Iterator[pa.RecordBatch]:
            nonlocal header
            if records:
                yield _rows(*place, records, header)
                header = False
            if buffer:
                yield piece(END if first else START)

        for batch in batches:
            for file, start, line in zip(*(batch.column(c).to_pylist() for c in ("file", "start", "value")), strict=True):
                if (file, start) != place:
                    if place:
                        yield from rest()
                    place, buffer, records = (file, start), [], []
                    opened = first = (file, start) in inside
                    header = start == 0
                buffer.append(line)
                opened ^= line.count('"') & 1 == 1
                if opened:
                    continue
                if first:
                    yield piece(END)
                    first = False
                elif line or len(buffer) > 1:
                    records.append("\n".join(buffer))
                buffer = []
                if len(records) == _RECORDS_A_BATCH:
                    yield _rows(*place, records, header)
                    records, header = [], False
        if place:
            yield from rest()

    return read


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, start, header, text in zip(*(batch.column(c).to_pylist() for c in ("file", "start", "header", "text")), strict=True):
            yield _rows(file, start, [text], header)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the CSV files under ``path``: file, header (whether it is
    the file's first record) and cells. Blank lines are no records.

    Files are in UTF-8; fields with quotes, commas or line breaks are quoted and
    quotes in them doubled. A quote in an unquoted field is not allowed."""
    source = spark.read.option("lineSep", "\n").text(path)
    lines = source.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes")).withColumn("before", F.sum("quotes").over(before))
    # A name and a number for each range that starts in a quoted field.
    inside = {(r.file, r.start) for r in ranges.where("before % 2 = 1").select("file", "start").toLocalIterator()}
    found = lines.mapInArrow(_read(inside), _COLUMNS)
    records = found.where(F.col("piece") == WHOLE).select("file", "start", "header", "cells")
    if inside:
        order = Window.partitionBy("file").orderBy("start", "piece")
        pieces = found.where(F.col("piece") != WHOLE).withColumn("record", F.count_if(F.col("piece") == START).over(order))
        whole = pieces.groupBy("file", "record").agg(
            F.min("start").alias("start"), F.min_by("header", F.struct("start", "piece")).alias("header"), F.sort_array(F.collect_list(F.struct("start", "piece", "text"))).alias("p")
        )
        whole = whole.select("file", "start", F.lit(0).alias("piece"), "header", F.lit(None).cast("array<string>").alias("cells"), F.array_join("p.text", "\n").alias("text"))
        records = records.unionByName(whole.mapInArrow(_joined, _COLUMNS).select("file", "start", "header", "cells"))
    return records.drop("start")


def named_cells(records: DataFrame, headers: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """Records with their file's header: file, names (its column names), cells;
    and all column names, in order of their first place. ``headers`` may give
    the header records, if they are stored apart.

    A header stands for the column it equals once trimmed, lower-cased and
    with spaces turned into underscores."""
    names = F.transform("cells", lambda c: F.translate(F.lower(F.trim(c)), " ", "_"))
    headers = (records if headers is None else headers).where("header").select("file", names.alias("names"))
    placed = headers.select(F.posexplode("names").alias("place", "name")).groupBy("name").agg(F.min("place").alias("place"))
    columns = [row["name"] for row in placed.orderBy("place", "name").collect()]
    return records.where("NOT header").select("file", "cells").join(headers, "file"), columns


def text_table(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One text column for each name, from :func:`named_cells`; cells that a
    file or a short record lacks are null."""
    place = "try_element_at(cells, nullif(int(array_position(names, {})), 0)) AS {}"
    return rows.selectExpr(*(place.format(quote_text(c), quote_name(c)) for c in columns))


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """The CSV files under ``path`` as one table, null tokens as null and types
    inferred from all values."""
    rows, columns = named_cells(csv_records(spark, path))
    text = null_token_cells(text_table(rows, columns))
    return apply_inferred_types(text, infer_types_on_driver(text))
