"""Approximate summaries against brute force on built rows."""

import random
from collections import Counter

from lendwise.operators.approximate import amount_quantiles, frequent_borrowers


def test_quantiles_within_rank_error(spark):
    rng = random.Random(7)
    rows = [("car", float(rng.randint(1, 500) * 25)) for _ in range(3000)]
    rows += [("boat", None), ("boat", None), (None, 100.0), ("home", 5.0)]
    df = spark.createDataFrame(rows, "purpose string, loan_amount double")
    got = {r["purpose"]: r for r in amount_quantiles(df).collect()}
    assert set(got) == {"car", "boat", "home"}
    assert got["boat"]["loans"] == 0 and got["boat"]["p50"] is None
    assert got["home"]["p99"] == 5.0
    xs = sorted(a for p, a in rows if p == "car")
    n = len(xs)
    for q, v in ((0.5, got["car"]["p50"]), (0.9, got["car"]["p90"]), (0.99, got["car"]["p99"])):
        below = sum(1 for x in xs if x < v)
        upto = sum(1 for x in xs if x <= v)
        assert below - 0.01 * n <= q * n <= upto + 0.01 * n


def test_frequent_borrowers_are_exactly_the_heavy_ones(spark):
    rng = random.Random(3)
    ids = ["HOT"] * 3000 + ["WARM"] * 120 + [f"C{rng.randint(0, 5000)}" for _ in range(6000)] + [None] * 50
    df = spark.createDataFrame([(i,) for i in ids], "customer_id string")
    counts = Counter(i for i in ids if i is not None)
    n = sum(counts.values())
    got = {r["customer_id"]: r["est_rows"] for r in frequent_borrowers(df).collect()}
    assert {k for k, v in counts.items() if v >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.009 * n and abs(v - counts[k]) <= 0.001 * n for k, v in got.items())
    assert got["HOT"] == 3000 and got["WARM"] == 120
