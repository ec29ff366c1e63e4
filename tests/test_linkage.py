"""Second ids planted among made-up borrowers are found again."""

import random

import pytest

from lendwise.operators.linkage import ATTRIBUTES, linked_borrowers

SCHEMA = "customer_id string, " + ", ".join(f"{c} {'double' if 'income' in c or 'balance' in c else 'string'}" for c in ATTRIBUTES)


def made_up_borrowers(rng, people, twice):
    def person():
        return [
            rng.choice(["Teacher", "Driver", "Nurse", "Owner", "Welder", "Clerk"]) + f" {rng.randrange(60)}",
            rng.choice(["1 year", "5 years", "10+ years", "Unknown"]),
            rng.choice(["RENT", "OWN", "MORTGAGE"]),
            rng.choice(["Verified", "Not Verified"]),
            float(rng.randrange(20, 150) * 1000),
            None,
            rng.choice("ABCDEFGHIJ"),
            round(rng.lognormvariate(9, 1), 2),
        ]

    rows, planted = [], set()
    for i in range(people):
        first = person()
        rows.append((f"C{i:05}", *first))
        if i < twice:
            # Another id; one attribute has changed since, case may differ.
            second = list(first)
            at = rng.choice([0, 1, 2, 3, 4, 6, 7])
            second[at] = person()[at]
            second[0] = second[0].upper()
            rows.append((f"D{i:05}", *second))
            planted.add((f"C{i:05}", f"D{i:05}"))
    # Many borrowers without any balance are no links.
    rows += [(f"E{i:05}", *person()[:7], 0.0) for i in range(400)]
    return rows, planted


@pytest.mark.parametrize("seed", [6, 7])
def test_precision_and_recall(spark, seed):
    rows, planted = made_up_borrowers(random.Random(seed), 3000, 150)
    df = spark.createDataFrame(rows + rows[:5] + [(None, *rows[0][1:])], SCHEMA)
    found = {(r.customer_id, r.other_id) for r in linked_borrowers(df).collect()}
    assert len(found & planted) >= 0.9 * len(planted)
    assert len(found & planted) >= 0.9 * len(found)


def test_no_borrowers(spark):
    assert linked_borrowers(spark.createDataFrame([], SCHEMA)).collect() == []
