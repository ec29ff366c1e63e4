"""Rule checks, rule learning and the catalog on small built tables."""

import pytest
from pyspark.sql import functions as F

from lendwise.operators import catalog as cat
from lendwise.operators.profiling import infer_types_on_driver, profile_table
from lendwise.operators.rules import learn_rules, merge_rules, rules_as_json
from lendwise.operators.validation import BETWEEN, MATCH, NOT_NULL, UNIQUE, Rule, collect_rules, summarize, validate_groups, validate_table


def _check(spark, values, ddl, rule):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    types = infer_types_on_driver(df)
    return validate_table(df, "t", [rule], types).collect()[0]


def test_not_null(spark):
    r = _check(spark, [1, None, None, 4], "c long", Rule("t", "c", NOT_NULL))
    assert (r["unexpected_count"], r["unexpected_percent"], r["success"], r["sample"]) == (2, 50.0, False, [])


def test_unique_counts_every_repeated_row(spark):
    r = _check(spark, [1, 1, 2, 3, None, None], "c long", Rule("t", "c", UNIQUE))
    assert (r["unexpected_count"], r["unexpected_percent"], r["missing_count"], r["sample"]) == (2, 50.0, 2, ["1"])


def test_range(spark):
    r = _check(spark, [0, 1, 5, 6, None], "c long", Rule("t", "c", BETWEEN, min=1.0, max=5.0))
    assert (r["unexpected_count"], r["unexpected_percent"], r["sample"]) == (2, 50.0, ["0", "6"])
    open_top = _check(spark, [0, 1, 5, 6, None], "c long", Rule("t", "c", BETWEEN, min=1.0))
    assert open_top["unexpected_count"] == 1


def test_pattern(spark):
    r = _check(spark, ["Fully Paid", "10+ years", None], "c string", Rule("t", "c", MATCH, regex=r"^[A-Za-z0-9_\s]*$"))
    assert (r["unexpected_count"], r["unexpected_percent"], r["sample"]) == (1, 50.0, ["10+ years"])


def test_text_numbers_are_checked_as_numbers(spark):
    r = _check(spark, ["5", "n/a", "30", None], "c string", Rule("t", "c", BETWEEN, min=1.0, max=10.0))
    assert (r["missing_count"], r["unexpected_count"], r["sample"]) == (2, 1, ["30"])


def test_errors_do_not_stop_other_rules(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "n long, s string")
    rules = [
        Rule("t", "missing", NOT_NULL),
        Rule("t", "n", BETWEEN),
        Rule("t", "s", BETWEEN, min=0.0, max=1.0),
        Rule("t", "n", MATCH, regex="x"),
        Rule("t", "n", UNIQUE),
    ]
    rows = {(r["column_name"], r["rule"]): r for r in validate_table(df, "t", rules, infer_types_on_driver(df)).collect()}
    for key in [("missing", NOT_NULL), ("n", BETWEEN), ("s", BETWEEN), ("n", MATCH)]:
        assert rows[key]["error"] and rows[key]["success"] is False and rows[key]["element_count"] is None
    assert rows[("n", UNIQUE)]["success"] is True
    summary = summarize(validate_table(df, "t", rules, infer_types_on_driver(df))).collect()[0]
    assert (summary["evaluated"], summary["successful"], summary["unsuccessful"], summary["success"]) == (5, 1, 4, False)


def test_learned_rules_pass_on_texts_that_look_like_numbers(spark):
    """Texts are compared as stored: 007 is not 7, and long numbers are present."""
    for values in (["007", "7", "1"], ["1.0", "1", "2.5"], ["12345678901234567890", "22345678901234567890", "5"]):
        df = spark.createDataFrame([(v,) for v in values], "c string")
        rules = collect_rules(learn_rules(profile_table(df, "t")))
        failed = [r for r in validate_table(df, "t", rules, infer_types_on_driver(df)).collect() if not r["success"]]
        assert rules and not failed, (values, failed)


def test_invalid_pattern_reports_one_error(spark):
    df = spark.createDataFrame([("a",), ("b",)], "c string")
    # Python rejects the first, only Spark the second.
    for broken in ("(", "(a)?(?(1)b|c)"):
        rules = [Rule("t", "c", MATCH, regex=broken), Rule("t", "c", MATCH, regex="^a$"), Rule("t", "c", UNIQUE)]
        rows = validate_table(df, "t", rules, {}).collect()
        assert sorted((r["unexpected_count"], r["error"] is None) for r in rows if r["error"] is None) == [(0, True), (1, True)]
        (error,) = [r for r in rows if r["error"]]
        assert error["success"] is False and error["element_count"] is None and "invalid pattern" in error["error"]


def test_pattern_on_text_without_values_passes(spark):
    r = _check(spark, [None, "n/a"], "c string", Rule("t", "c", MATCH, regex="^x$"))
    assert (r["error"], r["success"], r["missing_count"]) == (None, True, 2)


def test_instants_that_share_a_local_text_are_distinct(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # An hour apart, both 01:30 on the night clocks go back.
        df = spark.sql("SELECT timestamp_seconds(s) AS c FROM VALUES (1604208600), (1604212200) AS t(s)")
        assert profile_table(df, "t").first()["uniqueness"] is True
        assert validate_table(df, "t", [Rule("t", "c", UNIQUE)], {}).first()["success"] is True
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_each_table_is_read_once(spark, tmp_path):
    """Later steps read the counted values, not the table."""
    df = spark.range(50).selectExpr("id % 7 AS c", "cast(id AS string) AS s")
    df.write.parquet(str(tmp_path / "t"))
    df = spark.read.parquet(str(tmp_path / "t"))
    rules = [Rule("t", "c", UNIQUE), Rule("t", "c", BETWEEN, min=1.0), Rule("t", "s", MATCH, regex="^1")]
    result = validate_table(df, "t", rules, {})
    assert "FileScan" not in result._jdf.queryExecution().executedPlan().toString()
    assert [r["unexpected_count"] for r in result.orderBy("column_name", "rule").collect()] == [8, 50, 39]


def test_empty_table(spark):
    r = _check(spark, [], "c long", Rule("t", "c", UNIQUE))
    assert (r["element_count"], r["unexpected_count"], r["unexpected_percent"], r["success"]) == (0, 0, None, True)


def test_sample_keeps_twenty_smallest(spark):
    df = spark.range(100).select(F.col("id").alias("c"))
    r = validate_table(df, "t", [Rule("t", "c", BETWEEN, min=50.0)], {"c": "bigint"}).collect()[0]
    assert r["unexpected_count"] == 50 and r["sample"] == [str(i) for i in range(20)]


def test_grouped_validation(spark):
    df = spark.createDataFrame([("f1", 1), ("f1", 1), ("f2", 1), ("f2", 2)], "f string, c long")
    rows = validate_table(df, "t", [Rule("t", "c", UNIQUE)], {"c": "bigint"}, group_cols=("f",)).collect()
    assert {r["f"]: r["unexpected_count"] for r in rows} == {"f1": 2, "f2": 0}


def test_each_group_is_checked_as_a_table_of_its_own(spark):
    """Column v holds numbers, truth values, mixed texts or nothing, by group."""
    texts = {
        "numbers": ["10", "9", "9", "10", "n/a", "1e3"],
        "truths": ["True", "false", "True", None],
        "mixed": ["10", "9", "9", "10", "True", "x"],
        "tokens": ["n/a", None],
        None: ["7", "7"],
        "many": [str(n // 2) for n in range(100)],
    }
    rows = [(group, text, float(k % 3), "a b") for group, held in texts.items() for k, text in enumerate(held)]
    df = spark.createDataFrame(rows, "f string, v string, x double, w string")
    rules = [
        Rule("t", "v", NOT_NULL), Rule("t", "v", UNIQUE), Rule("t", "v", BETWEEN, min=1.0, max=9.5), Rule("t", "v", MATCH, regex="^[0-9]{1,2}$"),
        Rule("t", "x", UNIQUE), Rule("t", "x", BETWEEN, max=1.0), Rule("t", "x", MATCH, regex="1"), Rule("t", "x", BETWEEN),
        Rule("t", "w", BETWEEN, min=0.0), Rule("t", "f", UNIQUE), Rule("t", "f", BETWEEN, min=0.0), Rule("t", "gone", NOT_NULL),
        Rule("t", "w", MATCH, regex="("), Rule("other", "v", NOT_NULL),
    ]
    expected = []
    for group in texts:
        part = df.where(F.col("f").eqNullSafe(F.lit(group)))
        types = {column: kind for column, kind in infer_types_on_driver(part).items() if column != "f"}
        expected += [str((group, *r)) for r in validate_table(part, "t", rules, types).collect()]
    results = validate_groups(df, "t", rules, "f")
    assert results.columns == ["f", *validate_table(df, "t", rules, {}).columns]
    assert sorted(str(tuple(r)) for r in results.collect()) == sorted(expected)
    assert len(expected) == len(texts) * 13
    assert validate_groups(df, "t", [], "f").count() == 0


def test_profile_types_and_flags(spark):
    df = spark.createDataFrame(
        [("1", "1", "1", "True", None, "x"), ("n/a", "2f", "2.5", "false", None, "x"), ("3", "3", None, None, None, None)],
        "a string, b string, c string, d string, e string, f string",
    )
    p = {r["column_name"]: r for r in profile_table(df, "t").collect()}
    assert [p[c]["inferred_type"] for c in "abcdef"] == ["bigint", "string", "double", "boolean", "double", "string"]
    assert [p[c]["catalog_type"] for c in "abcdef"] == ["INTEGER", "VARCHAR", "FLOAT", "BOOLEAN", "FLOAT", "VARCHAR"]
    nums = spark.createDataFrame([(1, 1), (2, None), (None, None)], "u long, v long")
    q = {r["column_name"]: r for r in profile_table(nums, "n").collect()}
    assert q["u"]["uniqueness"] is True and q["v"]["uniqueness"] is False
    assert q["u"]["nullable"] and q["v"]["nullable"]


def test_learned_rules_pass_on_their_own_data(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.001/loan_count_yearwise.parquet")
    learned = learn_rules(profile_table(df, "loan_count_yearwise"))
    rules = collect_rules(learned)
    results = validate_table(df, "loan_count_yearwise", rules, infer_types_on_driver(df)).collect()
    assert results and all(r["success"] for r in results if r["rule"] != MATCH)


def test_merge_and_json(spark):
    stored = spark.createDataFrame(
        [("t", "a", BETWEEN, 0.0, 1.0, None), ("t", "old", NOT_NULL, None, None, None)],
        "dataset_name string, column_name string, rule string, min double, max double, regex string",
    )
    learned = spark.createDataFrame(
        [("t", "a", BETWEEN, 2.0, 3.0, None), ("t", "a", NOT_NULL, None, None, None), ("t", "a", MATCH, None, None, "^x$")],
        stored.schema,
    )
    merged = {(r["column_name"], r["rule"]): r for r in merge_rules(stored, learned).collect()}
    assert merged[("a", BETWEEN)]["min"] == 2.0 and ("old", NOT_NULL) in merged and len(merged) == 4
    import json

    text = rules_as_json(learned).collect()[0]["validation_rules"]
    assert json.loads(text) == [
        {"rule": NOT_NULL},
        {"rule": BETWEEN, "min": 2.0, "max": 3.0},
        {"rule": MATCH, "regex": "^x$"},
    ]


def test_register_and_upsert(spark):
    datasets = spark.createDataFrame([(3, "b", "old/b"), (8, "z", "old/z")], "dataset_id long, dataset_name string, path string")
    out = cat.register_datasets(spark, datasets, {"b": "new/b", "c": "new/c", "a": "new/a"})
    assert sorted(tuple(r) for r in out.collect()) == [(3, "b", "old/b"), (8, "z", "old/z"), (9, "a", "new/a"), (10, "c", "new/c")]
    again = cat.register_datasets(spark, out, {"b": "new/b", "c": "new/c", "a": "new/a"})
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in out.collect())
    columns = spark.createDataFrame(
        [(3, "x", "FLOAT", True, False, "[1]"), (3, "gone", "TEXT", False, False, "[2]")],
        "dataset_id long, column_name string, data_type string, nullable boolean, uniqueness boolean, validation_rules string",
    )
    observed = spark.createDataFrame(
        [(3, "x", "INTEGER", False, True), (9, "y", "VARCHAR", True, False)],
        "dataset_id long, column_name string, data_type string, nullable boolean, uniqueness boolean",
    )
    got = {(r[0], r[1]): tuple(r) for r in cat.upsert_columns(columns, observed).collect()}
    assert got == {
        (3, "x"): (3, "x", "INTEGER", False, True, "[1]"),
        (3, "gone"): (3, "gone", "TEXT", False, False, "[2]"),
        (9, "y"): (9, "y", "VARCHAR", True, False, None),
    }


def test_dataset_rules_lookup(spark):
    datasets = spark.createDataFrame([(1, "a", "p"), (2, "b", "q")], "dataset_id long, dataset_name string, path string")
    columns = spark.createDataFrame(
        [(1, "x", "FLOAT", True, False, "[]"), (2, "y", "TEXT", False, True, "[1]"), (9, "z", "TEXT", False, True, "[2]")],
        "dataset_id long, column_name string, data_type string, nullable boolean, uniqueness boolean, validation_rules string",
    )
    assert [tuple(r) for r in cat.dataset_rules(datasets, columns, "b").collect()] == [("y", "[1]")]
