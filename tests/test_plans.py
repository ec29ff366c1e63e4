"""Plan shape: the jobs run entirely inside the JVM, never pair rows
without a key, and let filters and column pruning reach the scan."""

import contextlib
import io

import pytest

from lendwise.plans import audits, catalog, checks, cleaning, reports

JOBS = [
    cleaning.clean_loans,
    cleaning.clean_customers,
    cleaning.repair_customer_ids,
    cleaning.latest_loans,
    cleaning.loan_status_changes,
    reports.approval_rate_by_segment,
    reports.performance_by_segment,
    reports.loans_with_customers,
    reports.regional_loan_trends_fan_out,
    reports.regional_trends_by_subregion,
    reports.loan_purpose_trends,
    audits.customer_id_collisions,
    audits.orphan_loans,
    audits.hot_borrower_concentration,
    audits.file_arrival_summary,
    catalog.column_profile,
    checks.validation_summary,
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def _plan(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_pairing(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert not [word for word in FORBIDDEN if word in plan]


def test_latest_version_shuffles_loans_at_most_once(spark, data_dir):
    plan = _plan(cleaning.latest_loans(spark, f"{data_dir}/sf0.001"), "simple")
    assert "WindowGroupLimit" in plan
    # Either the rows arrive partitioned by loan_id already, or the window
    # limits them within each partition before its one shuffle.
    assert plan.count("Exchange hashpartitioning(loan_id") <= 1
    assert plan.count("Exchange") == plan.count("Exchange hashpartitioning(loan_id")


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    before = sorted(map(tuple, reports.approval_rate_by_segment(spark, folder).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, reports.approval_rate_by_segment(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert [r[:3] for r in before] == [r[:3] for r in after]
    assert all(abs(a[3] - b[3]) < 1e-12 and abs(a[4] - b[4]) < 1e-6 for a, b in zip(before, after))


def test_cleaning_shuffles_nothing(spark, data_dir):
    plan = cleaning.clean_loans(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_types_that_a_profile_has_are_not_inferred_again(spark, monkeypatch):
    from lendwise.operators.profiling import profile_tables
    from lendwise.operators.validation import BETWEEN, NOT_NULL, Rule
    from lendwise.plans import common

    tables = {"t": spark.createDataFrame([("1", "x", "2"), ("2.5", "y", "3")], "rate string, name string, other string")}
    rules = [Rule("t", "rate", BETWEEN, min=1.0), Rule("t", "name", BETWEEN, min=1.0), Rule("t", "other", NOT_NULL)]
    want = {"t": {"rate": "double", "name": "string"}}
    assert common.types_for_rules(tables, rules) == want
    monkeypatch.delattr(common, "inferred_types")
    assert common.types_for_rules(tables, rules, profile_tables(tables)) == want
