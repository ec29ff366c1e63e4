"""Jobs that learn from whole tables, against plain Python over the same rows."""

import csv
import io
import math
import re
from collections import Counter, defaultdict

import pytest

from lendwise.functions.tokens import NULL_TOKENS
from lendwise.operators.cleaning import clean_all
from lendwise.plans import deliveries, discovery, reports
from lendwise.sources.csv import read_csv_text
from lendwise.sources.tables import CLEANED_NAMES, read_table, read_tables

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def delivered(spark, folder):
    """(path, dataset, delivered_at, column) -> cells, nulls as None."""
    found = {}
    for file in read_table(spark, folder, "delivered_files").collect():
        header, *rows = [r for r in csv.reader(io.StringIO(file.content, newline="")) if r]
        for i, name in enumerate(header):
            found[file.path, file.dataset_name, file.delivered_at, name] = [None if r[i] in NULL_TOKENS else r[i] for r in rows]
    return found


def numbers(cells, strip=""):
    cells = [c.translate(str.maketrans("", "", strip)) for c in cells if c is not None]
    return [float(c) for c in cells if NUMBER.fullmatch(c)]


def test_drift_equals_a_direct_comparison(spark, folder, delivered):
    want = {}
    latest = {}
    for (path, dataset, _, name), cells in sorted(delivered.items(), key=lambda x: (x[0][2], x[0][0])):
        now = numbers(cells, "$%,")
        if not now or name == "loan_id":
            continue
        if (dataset, name) in latest:
            before_path, before = latest[dataset, name]
            shift = max(abs(sum(x <= v for x in now) / len(now) - sum(x <= v for x in before) / len(before)) for v in {*now, *before})
            drifted = shift > 1.95 * math.sqrt(1 / len(now) + 1 / len(before))
            want[path, name] = (dataset, before_path, len(now), len(before), pytest.approx(shift), drifted)
        latest[dataset, name] = (path, now)
    got = {(r.path, r.column_name): (r.dataset_name, r.previous_path, r.numbers, r.previous_numbers, r["shift"], r.drifted) for r in deliveries.monitor_delivery_drift(spark, folder).collect()}
    assert want and got == want
    assert {drifted for *_, drifted in got.values()} == {True, False}


def test_running_profile_of_two_runs(spark, folder, delivered, tmp_path):
    """Half of the files first, then all: the second run reads only new ones."""
    files = read_table(spark, folder, "delivered_files")
    half = files.orderBy("path").limit(20)
    half.write.parquet(f"{tmp_path}/half/delivered_files.parquet")
    deliveries.cumulative_delivery_profile(spark, f"{tmp_path}/half", store=f"{tmp_path}/store").count()
    got = deliveries.cumulative_delivery_profile(spark, folder, store=f"{tmp_path}/store").collect()
    assert spark.read.parquet(f"{tmp_path}/store").groupBy("path", "column_name").count().where("count > 1").isEmpty()
    months = {(dataset, name, at.date().replace(day=1)) for _, dataset, at, name in delivered}
    assert len(got) == len(months) and {(r.dataset_name, r.column_name, r.month) for r in got} == months
    for r in got:
        cells = [c for (_, dataset, at, name), some in delivered.items() if (dataset, name) == (r.dataset_name, r.column_name) and at.date().replace(day=1) <= r.month for c in some]
        found = sorted(numbers(cells))
        assert (r.row_count, r.null_count, r.numbers) == (len(cells), cells.count(None), len(found))
        distinct = len({*cells} - {None})
        assert abs(r.approx_distinct - distinct) <= 0.05 * distinct
        if not found:
            assert r.approx_median is None
            continue
        near = 0.01 * len(found) + 1
        ranks = [i + 1 for i, x in enumerate(found) if x == r.approx_median]
        assert any(abs(i - len(found) / 2) <= near for i in ranks)


def test_patterns_accept_kept_shapes_only(spark, folder):
    def shape(text):
        return re.sub("[a-z]+", "a", re.sub("[A-Z]+", "A", re.sub("[0-9]+", "9", text)))

    got = {(r.dataset_name, r.column_name): r for r in discovery.learn_value_patterns(spark, folder).collect()}
    columns = 0
    for name, df in read_tables(spark, folder).items():
        rows = df.collect()
        for column in (c for c, kind in df.dtypes if kind == "string"):
            columns += 1
            values = [r[column] for r in rows if r[column] is not None and r[column] not in NULL_TOKENS]
            frequent = Counter(map(shape, values)).most_common()
            kept = held = 0
            while held < 0.95 * len(values):
                held += frequent[kept][1]
                kept += 1
            r = got[name, column]
            assert (r.shapes, r.accepted, r.rejected) == (kept, held, len(values) - held), column
            assert (r.pattern is None) == (kept == 0 or kept > 20)
            if r.pattern:
                assert sum(re.search(r.pattern, v) is not None for v in values) == held, (column, r.pattern)
                assert not re.search(r.pattern, values[0] + "\n")
    assert columns == len(got)


def test_join_keys_equal_a_direct_comparison(spark, folder):
    columns = {}
    for name, df in clean_all(read_tables(spark, folder)).items():
        rows = df.collect()
        for column, kind in df.dtypes:
            if kind in ("string", "bigint", "double") and (values := [r[column] for r in rows if r[column] is not None]):
                columns[CLEANED_NAMES[name], column, kind == "string"] = values
    want = {}
    for (table, column, text), values in columns.items():
        for (to_table, to_column, to_text), others in columns.items():
            if table != to_table and text == to_text:
                there = set(others)
                share = sum(v in there for v in values) / len(values)
                if share >= 0.5:
                    want[table, column, to_table, to_column] = (pytest.approx(share), pytest.approx(len(there) / len(others)))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in discovery.discover_join_keys(spark, folder).collect()}
    assert got == want
    assert ("loan_data", "customer_id", "customer_data", "customer_id") in got


def test_exported_marts_hold_the_published_rows(spark, folder, tmp_path):
    for _ in range(2):  # the second run replaces the first
        got = reports.export_marts_for_dashboards(spark, folder, out=str(tmp_path)).collect()
    rows = defaultdict(dict)
    for r in got:
        rows[r.mart_name, r.row_no][r.column_name] = r.text_value if r.number_value is None else r.number_value
    assert {p.name: len(list(p.glob("*.csv"))) for p in tmp_path.iterdir()} == {name: 1 for name, _ in rows}
    published = [{k: v for k, v in r.asDict().items()} for r in reports.performance_report(spark, folder).collect()]
    exported = [rows[key] for key in sorted(rows) if key[0] == "performance_by_segment"]
    assert exported == published
    years = [rows[key] for key in sorted(rows) if key[0] == "loan_purpose_trends"]
    assert years and all(isinstance(r["issue_year"], float) for r in years)
    order = [(r["purpose"], r["issue_year"]) for r in years]
    assert order == sorted(order)


def test_an_empty_mart_leaves_a_header(spark, tmp_path):
    from lendwise.sources.csv import write_csv_file

    write_csv_file(spark.createDataFrame([], "a string, b double"), str(tmp_path / "x"), ["a"])
    assert read_csv_text(spark, str(tmp_path / "x")).columns == ["a", "b"]


def test_default_timing_of_a_hand_worked_table(spark):
    import datetime

    from lendwise.operators.survival import default_timing

    def row(loan, status, month, year=2020.0):
        return loan, status, datetime.datetime(2021, month, 15), year

    # Made-up deliveries: loans 1 to 4 start in January; 1 defaults after two
    # months, 2 after four, 3 and 4 keep running until June. Loan 5 joins in
    # April and runs for two months. Loan 6 had defaulted when first seen.
    rows = [row(i, "Current", 1) for i in (1, 2, 3, 4)] + [row(1, "Default", 3), row(1, "Default", 3), row(2, "Charged Off", 5)]
    rows += [row(5, "Current", 4), row(6, "Default", 2), row(7, "Current", 1, None), row(None, "Current", 6)]
    got = default_timing(spark.createDataFrame(rows, "loan_id long, loan_status string, landed_at timestamp, issue_year double"))
    assert [tuple(r) for r in got.orderBy("months").collect()] == [
        (2020.0, 2, 5, 1, pytest.approx(0.8)),
        (2020.0, 4, 3, 1, pytest.approx(0.8 * 2 / 3)),
    ]


def test_both_zeros_are_one_value(spark):
    from lendwise.operators.profiling import profile_table
    from lendwise.operators.validation import UNIQUE, Rule, validate_table

    df = spark.createDataFrame([(0.0,), (-0.0,), (1.0,)], "x double")
    assert profile_table(df, "t").first()["distinct_count"] == 2
    assert validate_table(df, "t", [Rule("t", "x", UNIQUE)], {}).first()["unexpected_count"] == 2


def test_values_carry_no_column_names(spark):
    """Names would make up most of the memory that a task needs for its values."""
    from lendwise.operators.join_keys import column_values, comparable_columns

    tables = {"a": spark.createDataFrame([(1, True, "x")], "id int, flag boolean, name string"), "b": spark.createDataFrame([(1.0,)], "ref double")}
    values = column_values(tables)
    assert [kind for _, kind in values.dtypes] == ["int", "string", "bigint"]
    assert comparable_columns(tables) == [("a", "id", False), ("a", "name", True), ("b", "ref", False)]
    assert sorted(tuple(r) for r in values.collect()) == [(0, "1", 1), (1, "x", 1), (2, "1", 1)]
