"""Jobs that write: catalog upserts, exports, replaced tables, history."""

from lendwise.plans import catalog, checks
from lendwise.sources.csv import read_csv_text, write_csv
from lendwise.sources.csv_records import scan_csv
from lendwise.sources.sinks import append_history, read_history, replace_table
from lendwise.sources.tables import table_path


def test_catalog_run_twice_changes_nothing(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    first = catalog.catalog_into(spark, folder, folder, f"{scratch}/one")
    second = catalog.catalog_into(spark, folder, f"{scratch}/one", f"{scratch}/two")
    a = sorted(tuple(r) for r in first.collect())
    b = sorted(tuple(r) for r in second.collect())
    assert a == b
    ids = {r["dataset_name"]: r["dataset_id"] for r in spark.read.parquet(table_path(f"{scratch}/two", "catalog_datasets")).collect()}
    assert ids["loan_purposes"] == 12 and ids["loan_with_region"] == 13 and ids["customers"] == 6


def test_csv_round_trip_keeps_text(spark, scratch):
    # Made-up values chosen to be hard for CSV: separators, quotes,
    # backslashes, line breaks, surrounding spaces, non-ASCII.
    values = ['a,b', 'say "hi"', "back\\slash\\", "two\nlines", "\ttab", "  spaced  ", "naïve ✓", None, 'x\\"y']
    df = spark.createDataFrame([(v, float(i)) for i, v in enumerate(values)], "s string, d double")
    write_csv(df, f"{scratch}/csv")
    write_csv(df, f"{scratch}/csv")
    back = read_csv_text(spark, f"{scratch}/csv")
    got = sorted(((r["s"], float(r["d"])) for r in back.collect()), key=lambda x: x[1])
    assert [g[0] for g in got] == values


def test_csv_scan_types(spark, scratch):
    spark.createDataFrame([("1", "1"), ("n/a", "2f"), ("3", "x")], "a string, b string").coalesce(1).write.mode(
        "overwrite"
    ).option("header", "true").csv(f"{scratch}/typed")
    df = scan_csv(spark, f"{scratch}/typed")
    assert dict(df.dtypes) == {"a": "bigint", "b": "string"}
    assert sorted(r["a"] for r in df.collect() if r["a"] is not None) == [1, 3]


def test_replace_table_leaves_no_old_rows(spark, scratch):
    replace_table(spark.range(10), "replace_test", f"{scratch}/t")
    replace_table(spark.range(3), "replace_test", f"{scratch}/t")
    assert sorted(r[0] for r in spark.table("replace_test").collect()) == [0, 1, 2]


def test_history_keeps_runs(spark, scratch):
    df = spark.createDataFrame([("d1", 1), ("d2", 2)], "dataset_name string, v long")
    append_history(df, f"{scratch}/h", "run_1")
    append_history(df, f"{scratch}/h", "run_2")
    append_history(df, f"{scratch}/h", "run_2")
    rows = sorted((r["run_id"], r["dataset_name"], r["v"]) for r in read_history(spark, f"{scratch}/h").collect())
    assert rows == [("run_1", "d1", 1), ("run_1", "d2", 2), ("run_2", "d1", 1), ("run_2", "d2", 2)]


def test_validation_history_runs_agree(spark, data_dir):
    rows = checks.write_validation_history(spark, f"{data_dir}/sf0.001").collect()
    by_run = {}
    for r in rows:
        by_run.setdefault(r["run_id"], set()).add((r["dataset_name"], r["column_name"], r["rule"], r["success"], r["unexpected_count"]))
    assert set(by_run) == {"run_1", "run_2"} and by_run["run_1"] == by_run["run_2"]


def test_command_line_lists_and_runs_jobs(spark, data_dir, scratch):
    from lendwise.__main__ import jobs, main

    names = jobs()
    assert {"approval_rate_by_segment", "validate_raw_datasets", "clean_loans", "publish_marts"} <= set(names)
    main(["state_lookup_integrity", f"{data_dir}/sf0.001", "--out", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").count() >= 1


def test_validation_runs_add_to_one_history(spark, data_dir):
    from lendwise.session import shared_root
    from lendwise.sources.sinks import read_history

    def runs():
        return read_history(spark, f"{shared_root(spark)}/lendwise/validation/results").select("run_id").distinct().count()

    results = checks.validate_raw_datasets(spark, f"{data_dir}/sf0.001").count()
    before = runs()
    assert checks.validate_raw_datasets(spark, f"{data_dir}/sf0.001").count() == results
    assert runs() == before + 1
