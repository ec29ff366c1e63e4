"""A small hand-worked case through cleaning and all four marts.

The rows are made up for the test; the expected values were worked out by
hand from the rules each mart states.
"""

import pytest
from pyspark.sql import functions as F

from lendwise.operators import marts
from lendwise.operators.cleaning import (
    clean_customers,
    clean_loan_with_region,
    clean_lookup,
    clean_loans,
    clean_state_region,
    normalize_column_names,
)


@pytest.fixture(scope="module")
def cleaned(spark):
    customers = spark.createDataFrame(
        [
            ("b'A-1\\x8f'", "10+ years", "RENT", "Verified", "50000"),
            ("b'\\xe2B_2\\n'", "n/a", "OWN", "Not Verified", "abc"),
            ("b'C3'", "10+ years", "RENT", "Verified", "72000.5"),
            ("b'D4'", "2 years", "", "Verified", ""),
        ],
        "customer_id string, emp_length string, home_ownership string, verification_status string, annual_inc string",
    )
    loans = spark.createDataFrame(
        [
            (1, "b'A1'", "Fully Paid", 10000.0, " 36 months", "0.125", "car", 2017.0, "x"),
            (2, "b'A1'", "Charged Off", 5000.0, " 60 months", "0.25", "car", 2017.0, ""),
            (3, "b'C-3'", "In Grace Period", 1000.0, " 36 months", "0.0625", "house", 2018.0, ""),
            (4, "b'B2'", "Current", 20000.0, " 60 months", "0.125", "car", 2018.0, ""),
            (5, "b'B2'", "Late (16-30 days)", 4000.0, " 36 months", "bad", "boat", 2020.0, ""),
            (6, "b'D4'", "Default", 3000.0, " 36 months", "0.25", "", 2018.0, ""),
            (7, "b'Z9'", "Current", 7000.0, " 60 months", "0.125", "house", 2018.0, ""),
            (None, "b'A1'", "Current", 999.0, " 36 months", "0.125", "car", 2017.0, ""),
        ],
        "loan_id bigint, customer_id string, loan_status string, loan_amount double, term string, "
        "int_rate string, purpose string, issue_year double, notes string",
    )
    regional = spark.createDataFrame(
        [(1, 10000.0, "West"), (2, 5000.0, "West"), (3, 1000.0, "West"), (4, 20000.0, "South"),
         (5, 4000.0, "South"), (6, 3000.0, ""), (7, 7000.0, "Overseas")],
        "loan_id bigint, loan_amount double, region string",
    )
    states = spark.createDataFrame(
        [("CA", "Pacific", "West"), ("OR", "Pacific", "West"), ("AZ", "Mountain", "West"),
         ("TX", "West South Central", "South"), ("state", "subregion", "region"), ("FL", "South Atlantic", "South")],
        "state string, subregion string, region string",
    )
    purposes = spark.createDataFrame([("car",), ("house",)], "purpose string")
    yearly = spark.createDataFrame([(2017.0, 100), (2018.0, 200)], "issue_year double, loan_count bigint")
    return {
        "customers": clean_customers(customers),
        "loan_data": clean_loans(loans),
        "loan_with_region": clean_loan_with_region(regional),
        "state_with_region": clean_state_region(states),
        "loan_purposes": clean_lookup(purposes),
        "loan_count_yearwise": clean_lookup(yearly),
    }


def test_cleaning(cleaned):
    c = {r["customer_id"]: r for r in cleaned["customers"].collect()}
    assert set(c) == {"A1", "B2", "C3", "D4"}
    assert c["B2"]["employment_length"] == "Unknown" and c["B2"]["annual_income"] is None
    assert c["C3"]["annual_income"] == 72000.5 and c["D4"]["home_ownership"] is None
    loans = {r["loan_id"]: r for r in cleaned["loan_data"].collect()}
    assert sorted(loans) == [1, 2, 3, 4, 5, 6, 7]
    assert loans[3]["customer_id"] == "C3" and loans[2]["loan_term"] == 60.0
    assert loans[5]["interest_rate"] is None and loans[6]["purpose"] is None
    assert "notes" not in cleaned["loan_data"].columns


def test_approval_rate(cleaned):
    got = marts.approval_rate_report(marts.approval_rate_by_segment(cleaned["loan_data"], cleaned["customers"]))
    rows = [tuple(r) for r in got.collect()]
    assert rows[0] == ("OWN", "Unknown", "Not Verified", 12000.0, "50%", "$12,000.00")
    assert rows[1][:3] == ("RENT", "10+ years", "Verified")
    assert rows[1][3] == pytest.approx(5333.333333333333) and rows[1][4:] == ("33%", "$5,333.33")
    assert len(rows) == 2


def test_regional(cleaned):
    args = (cleaned["loan_with_region"], cleaned["loan_data"])
    plain = [tuple(r) for r in marts.regional_trends_report(marts.regional_loan_trends(*args)).collect()]
    assert plain == [("Overseas", "7,000", "12.50%", "60"), ("South", "24,000", "12.50%", "48"), ("West", "16,000", "14.58%", "44")]
    fan = marts.regional_loan_trends_fan_out(*args, cleaned["state_with_region"])
    assert {r["region"]: r["loan_amount"] for r in fan.collect()} == {"Overseas": 7000.0, "South": 48000.0, "West": 48000.0}
    sub = marts.regional_trends_by_subregion(*args, cleaned["state_with_region"])
    assert {(r["region"], r["sub_region"]): r["loan_amount"] for r in sub.collect()} == {
        ("West", "Pacific"): 32000.0, ("West", "Mountain"): 16000.0,
        ("South", "West South Central"): 24000.0, ("South", "South Atlantic"): 24000.0,
    }


def test_purpose_trends(cleaned):
    got = marts.loan_purpose_trends(cleaned["loan_data"], cleaned["loan_purposes"], cleaned["loan_count_yearwise"])
    rows = sorted(tuple(r) for r in got.collect())
    assert rows == [("boat", 2020.0, 1, None), ("car", 2017.0, 2, 100), ("car", 2018.0, 1, 200), ("house", 2018.0, 2, 200)]


def test_performance(cleaned):
    got = marts.performance_report(marts.performance_by_segment(cleaned["loan_data"], cleaned["customers"]))
    assert [tuple(r) for r in got.collect()] == [
        ("OWN", "Not Verified", "22,500.00", "50.00%"),
        ("RENT", "Verified", "6,187.50", "33.33%"),
    ]


def test_normalized_names(spark):
    df = spark.createDataFrame([(1,)], "` Loan  ID ` int")
    assert normalize_column_names(df).columns == ["loan__id"]
    clash = spark.createDataFrame([(1, 2)], "`A b` int, `a_b` int")
    with pytest.raises(ValueError):
        normalize_column_names(clash)


def test_unknown_labels_are_display_only(cleaned):
    from lendwise.operators.cleaning import label_unknown

    shown = {r["loan_id"]: r for r in label_unknown(cleaned["loan_data"]).collect()}
    assert shown[5]["interest_rate"] == "Unknown" and shown[1]["interest_rate"] == "0.125"
    assert dict(cleaned["loan_data"].dtypes)["interest_rate"] == "double"


def test_null_keys_match_only_when_asked(spark):
    loans = spark.createDataFrame([(1, None), (2, "A")], "loan_id long, customer_id string")
    customers = spark.createDataFrame([(None, "x"), ("A", "y")], "customer_id string, home_ownership string")
    plain = {r["loan_id"]: r["home_ownership"] for r in marts.loans_with_customers(loans, customers).collect()}
    nulls = {r["loan_id"]: r["home_ownership"] for r in marts.loans_with_customers(loans, customers, True).collect()}
    assert plain == {1: None, 2: "y"} and nulls == {1: "x", 2: "y"}


def test_hot_borrower_join_equals_plain_join(spark):
    # Made-up loans where one borrower holds most rows and has two borrower
    # records; a null id and an unknown id are included.
    loans = spark.createDataFrame(
        [(i, "HOT" if i % 4 else f"C{i % 7}") for i in range(400)] + [(900, None), (901, "NOBODY")],
        "loan_id long, customer_id string",
    )
    customers = spark.createDataFrame(
        [("HOT", "RENT"), ("HOT", "OWN")] + [(f"C{i}", "MORTGAGE") for i in range(7)] + [(None, "x")],
        "customer_id string, home_ownership string",
    )
    joined = marts.loans_with_customers(loans, customers)
    plain = loans.join(customers.where(F.col("customer_id").isNotNull()), "customer_id", "left").select(
        "loan_id", "customer_id", "home_ownership"
    )
    assert sorted(map(tuple, joined.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    assert joined.count() == 300 * 2 + 100 + 2
