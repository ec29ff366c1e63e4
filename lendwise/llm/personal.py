"""Find and redact personal data: checked formats, and learned look-alikes.

Addresses, internet addresses, card and phone numbers with a valid format are
always found. Generators with high recall propose more spans: anything with an
@, any long number however it is written. Boosted trees judge those by format
and by the words before them. They learn from the corpus itself: proposals that
are part of a span with a valid format are known to be personal, all others are
unlabelled, since people write the same data in other ways too. How many of
them do is estimated for each length of number, and thresholds calibrated by it
select the rest of the redactions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.llm.spans import let, matches
from lendwise.llm.tables import stored

KINDS = ("email", "ip", "card", "phone", "likely")
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Longest runs of digits with single spaces or hyphens between, 16 to 19 digits.
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Proposals: seven digits or more with up to two separators between them, and
# any text around an @.
NUMBER = r"(?<![0-9])[0-9](?:[\x20().,/-]{0,2}+[0-9]){6,}+"
ADDRESS = r"(?<![^\s@])[^\s@]++@[^\s@]++"

FEATURES = {
    "digits": "least(length(regexp_replace(m.found, '[^0-9]', '')), 24)",
    "at": "int(contains(m.found, '@'))",
    "dots": "least(length(m.found) - length(replace(m.found, '.', '')), 4)",
    "hyphens": "least(length(m.found) - length(replace(m.found, '-', '')), 4)",
    "spaces": "least(length(m.found) - length(replace(m.found, ' ', '')), 4)",
    "brackets": "int(contains(m.found, ')'))",
    "cue": "int(lower(m.before) rlike '(mail|phone|tel|call|fax|card|visa|contact|address)[^a-z]*$')",
    "glued": "int(m.before rlike '[A-Za-z0-9_=/\"]$')",
}
# A proposal is selected if spans of valid format are at least this share as
# frequent among its like as where its kind is purest.
PRECISION = 0.9
# Personal data of a kind is written in its valid format at least this often.
LEAST_VALID = 0.2
# Spans of valid format from which a kind's purest place is taken.
ENOUGH = 5
# Numbers of so many digits have a check digit: one that fails is no card.
CHECKED_DIGITS = 16


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(text: Column) -> Column:
    def valid(d: Column) -> Column:
        places = F.sequence(F.lit(1), F.length(d))

        def add(total: Column, i: Column) -> Column:
            digit = F.substring(d, i, F.lit(1)).cast("int")
            double = (F.length(d) - i) % 2 == 1
            return total + F.when(double, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

        return F.aggregate(places, F.lit(0), add) % 10 == 0

    return let(_digits(text), valid)


def _labelled(spans: Column, kind: str) -> Column:
    return F.transform(
        spans,
        lambda s: F.struct(F.lit(KINDS.index(kind)).alias("order"), s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind")),
    )


def proposals(docs: DataFrame, *keep: str) -> DataFrame:
    """The kept columns, ``base`` (spans of valid format, by kind, then start)
    and ``more`` (proposed spans with their features and ``valid``: whether
    they overlap a base span). Null texts are empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = {
        "email": matches(text, EMAIL, "@"),
        "ip": F.filter(matches(text, IP), lambda s: s["found"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        "card": F.filter(matches(text, CARD), lambda s: _luhn(s["found"])),
        "phone": F.filter(matches(text, PHONE, "+"), lambda s: F.length(_digits(s["found"])).between(8, 15)),
    }
    base = F.concat(*(_labelled(spans, kind) for kind, spans in found.items()))
    guesses = F.concat(matches(text, ADDRESS, "@"), matches(text, NUMBER))
    docs = docs.select(*keep, text.alias("_text"), base.alias("base"), guesses.alias("_more"))
    context = F.transform(
        "_more",
        lambda m: F.struct(
            m["start"].alias("start"),
            m["end"].alias("end"),
            m["found"].alias("found"),
            F.substring("_text", F.greatest(m["start"] - 15, F.lit(1)), F.least(m["start"], F.lit(16))).alias("before"),
        ),
    )
    docs = docs.select(*keep, F.array_sort("base").alias("base"), context.alias("_more"))
    features = ", ".join(f"{sql} AS {name}" for name, sql in FEATURES.items())
    valid = "exists(base, b -> b.start < m.end AND m.start < b.end) AS valid"
    return docs.select(*keep, "base", F.expr(f"transform(_more, m -> struct(m.start, m.end, {features}, {valid}))").alias("more"))


@dataclass
class Trees:
    """Boosted trees of two levels over the features, in log odds."""

    start: float
    trees: list[tuple]
    thresholds: dict[int, float]  # by kind, see _kind

    def log_odds(self, row: dict[str, int]) -> float:
        return self.start + sum(_leaf(t, row) for t in self.trees)

    def sql(self, item: str) -> str:
        return " + ".join([f"{self.start:.6f}D", *(_sql(t, item) for t in self.trees)])


def _kind(row: dict[str, int]) -> int:
    """Proposals with an @, and numbers by their count of digits, are kinds
    that differ in how often they have a valid format."""
    return -1 if row["at"] else row["digits"]


def _leaf(tree: tuple, row: dict[str, int]) -> float:
    while len(tree) > 1:
        name, most, low, high = tree
        tree = low if row[name] <= most else high
    return tree[0]


def _sql(tree: tuple, item: str) -> str:
    if len(tree) == 1:
        return f"{tree[0]:.6f}D"
    name, most, low, high = tree
    return f"CASE WHEN {item}.{name} <= {most} THEN {_sql(low, item)} ELSE {_sql(high, item)} END"


def _grow(rows: list[tuple[dict[str, int], float, float]], depth: int, rate: float = 0.5) -> tuple:
    """Best tree for (features, gradient, curvature) rows."""
    g, h = sum(r[1] for r in rows), sum(r[2] for r in rows)
    best, split = g * g / (h + 1) + 1e-6, None
    if depth:
        for name in FEATURES:
            sums: dict[int, list[float]] = {}
            for row, a, b in rows:
                total = sums.setdefault(row[name], [0.0, 0.0])
                total[0] += a
                total[1] += b
            low, curve = 0.0, 0.0
            for value in sorted(sums)[:-1]:
                low, curve = low + sums[value][0], curve + sums[value][1]
                gain = low * low / (curve + 1) + (g - low) ** 2 / (h - curve + 1)
                if gain > best:
                    best, split = gain, (name, value)
    if not split:
        return (rate * g / (h + 1),)
    name, most = split
    sides = [[r for r in rows if (r[0][name] <= most) == low] for low in (True, False)]
    return (name, most, _grow(sides[0], depth - 1, rate), _grow(sides[1], depth - 1, rate))


def learn(found: DataFrame, rounds: int = 20) -> Trees:
    """Fit the trees on all proposals, counted by their features: a table whose
    size depends on the features alone."""
    names = list(FEATURES)
    counted = (
        found.select(F.explode_outer("more").alias("m"))
        .where("m IS NOT NULL")
        .groupBy(*(F.col(f"m.{n}").alias(n) for n in names))
        .agg(F.count("*").alias("_n"), F.count_if("m.valid").alias("_valid"))
        .collect()
    )
    rows = [({n: r[n] for n in names}, r["_n"], r["_valid"]) for r in counted]
    rows.sort(key=lambda r: tuple(r[0].values()))
    total, valid = sum(r[1] for r in rows), sum(r[2] for r in rows)
    model = Trees(math.log((valid + 1) / (total - valid + 1)), [], {})
    for _ in range(rounds if rows else 0):
        slopes = []
        for row, n, good in rows:
            p = 1 / (1 + math.exp(-model.log_odds(row)))
            slopes.append((row, good - n * p, n * p * (1 - p)))
        model.trees.append(_grow(slopes, 2))
    chances = [(row, good, 1 / (1 + math.exp(-model.log_odds(row)))) for row, _, good in rows]
    for kind in {_kind(row) for row in (r[0] for r in rows)}:
        purest = max([LEAST_VALID, *(p for row, good, p in chances if good >= ENOUGH and _kind(row) == kind)])
        least = PRECISION * (1.0 if kind >= CHECKED_DIGITS else purest)
        model.thresholds[kind] = math.log(least / (1 - least))
    return model


def select(found: DataFrame, model: Trees) -> DataFrame:
    """Replace ``more`` by ``spans``: base spans, and the proposals that the
    model selects and that overlap no base span nor each other."""
    if not model.thresholds:
        chosen = F.expr("filter(more, m -> false)")
    else:
        least = " ".join(f"WHEN {kind} THEN {value:.6f}D" for kind, value in sorted(model.thresholds.items()))
        least = f"CASE if(m.at = 1, -1, m.digits) {least} END"
        chosen = F.expr(f"filter(more, m -> NOT m.valid AND {model.sql('m')} >= {least})")

    def apart(spans: Column) -> Column:
        return F.filter(spans, lambda s, i: ~F.exists(F.slice(spans, 1, i), lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"])))

    more = let(chosen, apart)
    return found.select(*(c for c in found.columns if c != "more"), F.concat("base", F.array_sort(_labelled(more, "likely"))).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind, as in ``[email]``; what
    overlapping spans cover together is replaced once."""

    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["end"]
        gap = F.substring(text, state["end"] + 1, s["start"] - state["end"])
        parts = F.when(fresh, F.concat(state["parts"], F.array(gap, F.concat(F.lit("["), s["kind"], F.lit("]"))))).otherwise(state["parts"])
        return F.struct(F.greatest(state["end"], s["end"]).alias("end"), parts.alias("parts"))

    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("parts"))

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring(text, state["end"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(by_start, start, step, finish)).otherwise(text)


def redact(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced in ``text``; other columns
    stay, but for ``n_chars``, which follows the text if it is there."""
    whole = docs.select("text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"))
    found = stored(proposals(whole, "document"), "personal")
    spans = select(found, learn(found))
    text = redacted(F.col("document.text"), F.col("spans"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return spans.select(*(new.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns))
