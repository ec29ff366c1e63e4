"""Status history, reconciliation and delivered files on small built tables."""

import datetime as dt

from lendwise.operators.cleaning import label_unknown
from lendwise.operators.portfolio import differing_amounts, status_history
from lendwise.sources.deliveries import delivered_loans


def test_status_history(spark):
    def at(month, day=5):
        return dt.datetime(2021, month, day, tzinfo=dt.timezone.utc)

    # Made-up deliveries; nothing lands in March.
    rows = [
        (1, "Current", at(1), "a"),
        (1, "Current", at(1), "a"),
        (1, "Late", at(1, 9), "b"),
        (1, "Fully Paid", at(4), "d"),
        (2, "Current", at(2), "c"),
        (2, "n/a", at(4), "d"),
        (2, "Late", at(4), "d"),
        (3, None, at(2), "c"),
        (None, "Current", at(6), "e"),
    ]
    df = spark.createDataFrame(rows, "loan_id long, loan_status string, landed_at timestamp, source_file string")
    got = {(r["month"].month, r["loan_status"]): r["loans"] for r in status_history(df).collect()}
    assert got == {
        (1, "Late"): 1,
        (2, "Late"): 1, (2, "Current"): 1, (2, None): 1,
        (3, "Late"): 1, (3, "Current"): 1, (3, None): 1,
        (4, "Fully Paid"): 1, (4, "Late"): 1, (4, None): 1,
    }
    assert status_history(df.limit(0)).count() == 0


def test_differing_amounts(spark):
    schema = "loan_id long, loan_amount double"
    loans = [(1, 5.0), (1, 5.0), (2, 7.0), (2, 6.0), (3, None), (4, 1.0), (5, None), (None, 1.0)]
    extract = [(1, 5.0), (2, 6.0), (3, None), (5, 2.0), (6, None), (None, 2.0)]
    got = differing_amounts(spark.createDataFrame(loans, schema), spark.createDataFrame(extract, schema))
    assert sorted(tuple(r) for r in got.collect()) == [
        (2, "amount", [6.0, 7.0], [6.0]),
        (4, "missing", [1.0], []),
        (5, "amount", [], [2.0]),
        (6, "unknown", [], []),
    ]


def test_delivered_loans(spark):
    at = dt.datetime(2021, 1, 1)
    # Made-up files: drifting headers, quoted line breaks, a header alone, no text at all.
    files = [
        ("p1", "loan_data", at, 'loan_id,Loan_Status,notes,loan_amount\nL1,Current,"a ""b"",\nc\\ ",100\nL2,n/a,,1e3\n'),
        ("p2", "loan_data", at, "loan_id, Issue Year ,channel\n3,2017,web\n3,2017.0,web\n4,x,NULL\n"),
        ("p3", "loan_data", at, "loan_id,notes\n"),
        ("p4", "loan_data", at, None),
        ("p5", "customers", at, "customer_id\n1\n"),
    ]
    df = spark.createDataFrame(files, "path string, dataset_name string, delivered_at timestamp, content string")
    got = delivered_loans(df).select(
        "source_file", "loan_id", "loan_status", "notes", "loan_amount", "issue_year", "channel"
    )
    assert sorted((tuple(r) for r in got.collect()), key=str) == [
        ("p1", "L1", "Current", 'a "b",\nc\\ ', 100.0, None, None),
        ("p1", "L2", None, None, 1000.0, None, None),
        ("p2", "3", None, None, None, 2017.0, "web"),
        ("p2", "3", None, None, None, 2017.0, "web"),
        ("p2", "4", None, None, None, None, None),
    ]


def test_unknown_labels(spark):
    df = spark.createDataFrame([(0.1249, None, None), (None, 36.0, "x")], "interest_rate double, loan_term double, purpose string")
    assert [tuple(r) for r in label_unknown(df).collect()] == [("0.1249", "Unknown", None), ("Unknown", "36.0", "x")]
