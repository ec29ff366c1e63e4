"""Borrowers who appear under several ids, found by their other attributes.

Records that agree on a few selective attributes are compared on all of them. How
much an agreement says follows from two chances for each attribute: that two
records of one person agree (learned from the compared pairs by expectation
maximisation, each blocking rule judging the attributes that it does not use), and
that two random records do (from the frequencies of all values). The odds of the
attributes multiply to the odds that two records are one person's.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.session import shared_root

# Attributes must be independent of one another: the average balance follows
# from the total, so it is left out.
ATTRIBUTES = (
    "employee_title",
    "employment_length",
    "home_ownership",
    "verification_status",
    "annual_income",
    "annual_joint_income",
    "state",
    "total_current_balance",
)
# Pairs are compared if they agree on all attributes of one rule.
RULES = (("total_current_balance",), ("annual_income", "employee_title", "state"))
# Records that may share a rule's values; where more do, agreeing on them says
# little, and records must agree on the attributes below too.
BLOCK = 200
FURTHER = ("employee_title", "state", "annual_income", "employment_length", "home_ownership", "total_current_balance")
# The chance from which a pair counts as linked.
LINKED = 0.7


def borrower_records(customers: DataFrame) -> DataFrame:
    """customer_id and comparable attributes, repeated rows once. ``Unknown``
    employment and amounts of zero say nothing; case and outer spaces do not
    count."""
    columns = {c: F.lower(F.trim(F.col(c).cast("string"))) for c in ATTRIBUTES}
    texts = [F.when(~c.isin("", "unknown", "0.0", "-0.0"), c).alias(name) for name, c in columns.items()]
    return customers.where("customer_id IS NOT NULL").select("customer_id", *texts).distinct()


def random_agreement(records: DataFrame) -> dict[str, float]:
    """Chance that two random records with a value agree on it."""
    cells = F.inline(F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in ATTRIBUTES)))
    counts = records.select(cells).where("value IS NOT NULL").groupBy("name", "value").count()
    n = F.col("count").cast("double")
    rows = counts.groupBy("name").agg((F.sum(n * n) / (F.sum(n) * F.sum(n))).alias("chance")).collect()
    found = {row["name"]: row["chance"] for row in rows}
    return {c: min(max(found.get(c, 0.5), 1e-9), 0.999) for c in ATTRIBUTES}


def compared_pairs(records: DataFrame) -> DataFrame:
    """a, b (ids, a < b), rule (the first one that the pair meets) and pattern:
    for each attribute 1 if equal, 0 if not, - if one is missing."""
    rules = [F.struct(F.lit(i).alias("rule"), F.when(F.size(F.array_compact(F.array(*rule))) == len(rule), F.xxhash64(*rule)).alias("key")) for i, rule in enumerate(RULES)]
    keyed = records.select("*", F.inline(F.array(*rules))).where("key IS NOT NULL")
    crowded = keyed.groupBy("rule", "key").count().where(F.col("count") > BLOCK).select("rule", "key", F.lit(True).alias("crowded"))
    keyed = keyed.join(crowded, ["rule", "key"], "left").withColumn("key", F.when(F.col("crowded"), F.xxhash64("key", *FURTHER)).otherwise(F.col("key")))
    sides = [keyed.select("rule", "key", F.col("customer_id").alias(x), F.struct(*ATTRIBUTES).alias(f"of_{x}")) for x in ("a", "b")]
    pattern = F.concat(*(F.expr(f"CASE WHEN of_a.{c} = of_b.{c} THEN '1' WHEN of_a.{c} <> of_b.{c} THEN '0' ELSE '-' END") for c in ATTRIBUTES))
    pairs = sides[0].join(sides[1], ["rule", "key"]).where("a < b").select("a", "b", "rule", pattern.alias("pattern"))
    # An id may have several records: the pair's closest ones count.
    closest = F.struct(F.length(F.translate("pattern", "0-", "")), -F.length(F.translate("pattern", "1-", "")), "pattern")
    return pairs.groupBy("a", "b").agg(F.min("rule").alias("rule"), F.max_by("pattern", closest).alias("pattern"))


def true_agreement(counts: dict[tuple[int, str], int], random: dict[str, float], rounds: int = 100) -> tuple[dict[str, float], float]:
    """Chance that two records of one person agree on each attribute, and the
    number of pairs that are one person's (at least 1), from how often each rule
    met each pattern."""
    weighed = {c: [0.0, 0.0] for c in ATTRIBUTES}
    pairs = 1.0
    for number, rule in enumerate(RULES):
        patterns = [(pattern, n) for (r, pattern), n in counts.items() if r == number]
        free = [(i, c) for i, c in enumerate(ATTRIBUTES) if c not in rule]
        total = sum(n for _, n in patterns)
        if not total:
            continue
        share, chance = 0.5, dict.fromkeys(ATTRIBUTES, 0.9)
        for _ in range(rounds):
            agreed, seen, same = dict.fromkeys(ATTRIBUTES, 0.0), dict.fromkeys(ATTRIBUTES, 0.0), 0.0
            for pattern, n in patterns:
                one, two = share, 1 - share
                for i, c in free:
                    if pattern[i] != "-":
                        hit = pattern[i] == "1"
                        one *= chance[c] if hit else 1 - chance[c]
                        two *= random[c] if hit else 1 - random[c]
                p = n * one / (one + two)
                same += p
                for i, c in free:
                    if pattern[i] != "-":
                        seen[c] += p
                        agreed[c] += p * (pattern[i] == "1")
            share = min(max(same / total, 1e-6), 1 - 1e-6)
            # One more agreement and disagreement keep rare cases possible.
            chance = {c: (agreed[c] + 0.9) / (seen[c] + 1) for c in ATTRIBUTES}
        pairs = max(pairs, same)
        for _, c in free:
            weighed[c][0] += chance[c] * seen[c]
            weighed[c][1] += seen[c]
    return {c: min(max(a / b if b else 0.9, random[c]), 0.999) for c, (a, b) in weighed.items()}, pairs


def linked_borrowers(customers: DataFrame) -> DataFrame:
    """Pairs of ids that are one person's: customer_id, other_id (the greater
    one), probability, agreeing and differing (numbers of attributes).

    ``customers`` are cleaned borrower records."""
    shared_root(customers.sparkSession)
    records = borrower_records(customers).checkpoint()
    pairs = compared_pairs(records).checkpoint()
    # At most one row for each rule and pattern.
    counts = {(r["rule"], r["pattern"]): r["count"] for r in pairs.groupBy("rule", "pattern").count().collect()}
    random = random_agreement(records)
    true, expected = true_agreement(counts, random)
    borrowers = max(2, records.select("customer_id").distinct().count())
    weight = F.lit(math.log(2 * expected / borrowers / (borrowers - 1)))
    for i, c in enumerate(ATTRIBUTES):
        mark = F.substring("pattern", i + 1, 1)
        agree, differ = math.log(true[c] / random[c]), math.log((1 - true[c]) / (1 - random[c]))
        weight = weight + F.when(mark == "1", agree).when(mark == "0", differ).otherwise(0.0)
    scored = pairs.withColumn("probability", 1 / (1 + F.exp(-weight))).where(F.col("probability") >= LINKED)
    return scored.select(
        F.col("a").alias("customer_id"),
        F.col("b").alias("other_id"),
        "probability",
        F.length(F.translate("pattern", "0-", "")).alias("agreeing"),
        F.length(F.translate("pattern", "1-", "")).alias("differing"),
    )
