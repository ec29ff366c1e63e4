"""Ranged CSV scan against Python's csv module on the whole file."""

import csv
import datetime
import io
import random

import pytest

from lendwise.plans import deliveries
from lendwise.sources.csv_records import csv_records, scan_csv
from lendwise.sources.deliveries import store_files


@pytest.fixture
def small_ranges(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97b")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_records_that_span_ranges(spark, tmp_path, small_ranges):
    """Files made up for the test: long notes with line breaks, quotes and
    commas, so that ranges start inside quoted fields or lie in them wholly."""
    rng = random.Random(8)
    want = set()
    for n in range(4):
        text = io.StringIO()
        out = csv.writer(text, lineterminator="\r\n" if n == 3 else "\n")
        out.writerow(["id", "no te\nx" if n == 2 else "note"])
        for i in range(60):
            note = "".join(rng.choice(['a', '\n', '"', ',', ' ', '\\']) for _ in range(rng.choice([0, 5, 30, 400])))
            out.writerow([f"{n}-{i}", note])
        (tmp_path / f"{n}.csv").write_bytes(text.getvalue().encode())
        rows = list(csv.reader(io.StringIO(text.getvalue(), newline="")))
        want |= {(n, i == 0, *row) for i, row in enumerate(rows)}
    found = csv_records(spark, str(tmp_path))
    assert found.rdd.getNumPartitions() > 20
    got = [(int(r.file[-5]), r.header, *r.cells) for r in found.collect()]
    assert len(got) == len(want) and set(got) == want


def test_types_short_records_and_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Loan ID,rate,flag\n1,0.5,true\n2\n\n3,n/a,False\n")
    (tmp_path / "b.csv").write_text("rate,loan_id,extra\n1,04,x\n")
    (tmp_path / "c.csv").write_text("only_header\n")
    df = scan_csv(spark, str(tmp_path))
    assert dict(df.dtypes) == {"loan_id": "bigint", "rate": "double", "flag": "boolean", "extra": "string", "only_header": "double"}
    got = sorted((r.loan_id, r.rate, r.flag, r.extra, r.only_header) for r in df.collect())
    assert got == [(1, 0.5, True, None, None), (2, None, None, None, None), (3, None, False, None, None), (4, 1.0, None, "x", None)]


def test_delivered_datasets_are_loaded_together(spark, tmp_path):
    # Made-up deliveries of one dataset whose columns and formats drift.
    contents = ['id,flag\n36,True\n36.0,TRUE\n', 'ID,name\n7,"a\n""b"""\n7,NULL\n', "extra\n"]
    rows = [(f"in/{i}.csv", "things", datetime.datetime(2024, 1, 1 + i), c) for i, c in enumerate(contents)]
    schema = "path string, dataset_name string, delivered_at timestamp, content string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/delivered_files.parquet")
    for _ in range(2):  # a second run replaces the first
        got = {tuple(r) for r in deliveries.load_delivered_datasets(spark, str(tmp_path), out=f"{tmp_path}/out").collect()}
    assert got == {
        ("things", "id", "double", 4, 0, 2),
        ("things", "flag", "boolean", 4, 2, 1),
        ("things", "name", "string", 4, 3, 1),
        ("things", "extra", "double", 4, 4, 0),
    }
    table = spark.read.parquet(f"{tmp_path}/out/tables/things.parquet")
    assert sorted(r.id for r in table.collect()) == [7.0, 7.0, 36.0, 36.0]


def test_deliveries_with_one_header_are_stored_together(spark, tmp_path):
    """Files made up for the test: 60 deliveries with two headers, some with
    blank lines, quoted line breaks or no records, and one with an open quote, which must not
    spoil the others."""
    headers = ['id,"no te"', 'id,"no\nte"']
    contents = [f'{headers[i % 2]}\n{i},"a\n""{i}"""\n' for i in range(57)] + [f"\n{headers[0]}\n\n57,x", f"{headers[0]}\n", 'id,broken\n59,"x\n']
    files = spark.createDataFrame([("things", f"in/{i}.csv", c) for i, c in enumerate(contents)], "dataset_name string, path string, content string")
    store_files(files.repartition(3), f"{tmp_path}/files")
    assert len(spark.read.text(f"{tmp_path}/files").inputFiles()) <= 3 * 2 + 1
    found = csv_records(spark, f"{tmp_path}/files").collect()
    assert {r.cells[1] for r in found if r.header} == {"no te", "no\nte", "broken"}
    assert {r.cells[0]: r.cells[1].strip() for r in found if not r.header} == {**{str(i): f'a\n"{i}"' for i in range(57)}, "57": "x"}
    assert sum(not r.header for r in found) == 58
