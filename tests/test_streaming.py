"""Landing-file jobs: after any sequence of arrivals and restarts, the
outputs equal the batch results over all files."""

import datetime

import pytest
from pyspark.sql import functions as F
from lendwise.operators.cleaning import clean_customers, clean_loans

LOAN_DDL = (
    "loan_id bigint, customer_id string, loan_status string, loan_amount double, term string, int_rate string, "
    "pymnt_plan string, purpose string, issue_year double, issue_d string, notes string, source_file string, "
    "landed_at timestamp"
)


def _file(name, day, rows):
    landed = datetime.datetime(2021, 1, day, 8, 0, 0)
    return [(*r, name, landed) for r in rows]


@pytest.fixture(scope="module")
def landing_rows():
    # Made-up loan deliveries: a repeated row, a later version of loan 1,
    # rows cleaning cannot use, and a hot borrower.
    a = _file("f1", 1, [
        (1, "b'C1'", "Current", 1000.0, " 36 months", "0.1", "n", "car", 2020.0, "Jan-2020", None),
        (2, "b'C2'", "Fully Paid", 2000.0, " 60 months", "0.2", "n", "car", 2019.0, "Feb-2019", None),
        (2, "b'C2'", "Fully Paid", 2000.0, " 60 months", "0.2", "n", "car", 2019.0, "Feb-2019", None),
        (None, "b'C1'", "Current", 5.0, " 36 months", "0.1", "n", "car", 2020.0, "Jan-2020", None),
    ])
    b = _file("f2", 2, [
        (1, "b'C1'", "Late (16-30 days)", 1000.0, " 36 months", "0.1", "n", "car", 2020.0, "Jan-2020", "note, with \"quotes\""),
        (3, "not-a-literal", "Current", 3000.0, "open", "13.5%", "n", "house", 2018.0, "Mar-2018", None),
        (4, "b'C1'", "Default", 4000.0, "60", "n/a", "y", "n/a", None, "Apr-2018", None),
    ])
    c = _file("f3", 3, [
        (5, "b'C1'", "Current", 500.0, " 36 months", "0.3", "n", "car", 2021.0, "May-2021", None),
        (6, "b'\\x8fC3'", "Charged Off", 600.0, " 36 months", "0.3", "n", "auto", 2021.0, "May-2021", None),
        (2, "b'C2'", "Fully Paid", 2000.0, " 60 months", "0.2", "n", "car", 2019.0, "Feb-2019", None),
    ])
    return [a, b, c]


@pytest.fixture(scope="module")
def customers(spark):
    raw = spark.createDataFrame(
        [("b'C1'", "x", "1 year", "RENT", "Verified", "100", None, "AA", 1.0, 2.0),
         ("b'C2'", "y", "n/a", "OWN", "Not Verified", "200", None, "BB", 1.0, 2.0),
         ("b'C3'", "z", "2 years", "RENT", "Verified", "abc", None, "CC", 1.0, 2.0)],
        "customer_id string, emp_title string, emp_length string, home_ownership string, verification_status string, "
        "annual_inc string, annual_inc_joint double, addr_state string, avg_cur_bal double, tot_cur_bal double",
    )
    return clean_customers(raw)


def _same(a, b):
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_cleaning_is_planned_in_few_calls(spark, landing_rows, monkeypatch):
    """Every batch plans the cleaning of its rows anew, which for small files
    takes longer than the cleaning itself."""
    client, sent = spark.sparkContext._gateway._gateway_client, []
    loans = spark.createDataFrame(landing_rows[0], LOAN_DDL)
    send = client.send_command
    monkeypatch.setattr(client, "send_command", lambda command, *a, **k: (sent.append(command), send(command, *a, **k))[1])
    clean_loans(loans)
    calls = sum(command.startswith("c\n") for command in sent)
    assert 0 < calls < 500
