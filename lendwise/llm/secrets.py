"""Find credentials: known forms, and strings that look random.

Long strings are tested against the narrowest alphabet that they fit
(hexadecimal, letters, base 32, letters and digits, base 64): are all
characters equally frequent (chi-squared), is their mean place in the middle,
do runs above and below it have the right number, and do neighbours correlate?
Letters are ordered by how frequent they are in words. Ordinary names and
numbers fail one of these. Failing is a discovery, and how many discoveries
may be false is controlled apart for each encoding and length, because short
strings say less. Strings that pass are reported as random.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.llm.spans import let, matches
from lendwise.llm.tables import stored

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
# 20 characters or more with a letter.
LONG = r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}+={0,2}"

DIGITS, LOWER = "0123456789", "etaoinsrhldcumfpgwybvkxjqz"
UPPER = LOWER.upper()
# Narrowest first: pattern of the whole string, and its alphabet in order. Small
# and capital letters are at opposite ends, so that names in one case stand out.
ENCODINGS = (
    ("^[0-9a-f]+(-[0-9a-f]+)*$", DIGITS + "abcdef"),
    ("^[0-9A-F]+(-[0-9A-F]+)*$", DIGITS + "ABCDEF"),
    ("^[a-z]+$", LOWER),
    ("^[A-Z]+$", UPPER),
    ("^[a-z2-7]+=*$", LOWER + "234567"),
    ("^[A-Z2-7]+=*$", UPPER + "234567"),
    ("^[0-9a-z]+$", LOWER + DIGITS),
    ("^[0-9A-Z]+$", UPPER + DIGITS),
    ("^[A-Za-z]+$", LOWER + UPPER[::-1]),
    ("^[0-9A-Za-z]+$", LOWER + DIGITS + UPPER[::-1]),
    ("", LOWER + DIGITS + "+/" + UPPER[::-1]),
)
# Share of discoveries that may be false.
FALSE_DISCOVERIES = 0.05


def _tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds z (to about 0.0002)."""
    return 1 / (1 + F.exp(F.least(F.lit(1.5976) * z + F.lit(0.070566) * z * z * z, F.lit(700.0))))


def _randomness(text: Column, alphabet: str) -> Column:
    """Chance of a string at least this uneven, if its characters were random."""
    size = float(len(alphabet))
    middle, spread = (size - 1) / 2, (size * size - 1) / 12

    def tests(x: Column) -> Column:
        n = F.size(x).cast("double")

        def total(values: Column) -> Column:
            return F.aggregate(values, F.lit(0.0), lambda a, y: a + y)

        squares = total(F.transform(F.sequence(F.lit(0), F.lit(int(size) - 1)), lambda c: F.pow(F.size(F.filter(x, lambda y: y == c)), F.lit(2.0))))
        chi = (squares * size / n - n - (size - 1)) / F.sqrt(2 * (size - 1) * (1 - 1 / n))
        following = F.slice(x, 2, F.size(x) - 1)
        pairs = F.slice(x, 1, F.size(x) - 1)
        changes = total(F.zip_with(pairs, following, lambda a, b: F.when((a > middle) != (b > middle), 1.0).otherwise(0.0)))
        runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        serial = total(F.zip_with(pairs, following, lambda a, b: (a - middle) * (b - middle))) / spread / F.sqrt(n - 1)
        level = total(F.transform(x, lambda a: a - middle)) / F.sqrt(n * spread)
        return F.least(F.lit(1.0), 4 * F.least(_tail(chi), *(2 * _tail(F.abs(z)) for z in (level, runs, serial))))

    # Base 64 has a second form, with - and _ for the last two characters.
    text = F.translate(text, "-_", "+/")
    places = F.transform(F.split(F.regexp_replace(text, "=+$", ""), ""), lambda c: F.instr(F.lit(alphabet), c) - 1)
    return let(F.filter(places, lambda i: i >= 0), tests)


def candidates(docs: DataFrame, *keep: str) -> DataFrame:
    """The kept columns, ``base`` (spans of known forms, by start) and
    ``mixed`` (other long strings with their encoding, length class and
    chance p). Null texts are empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def labelled(spans: Column, kind: str) -> Column:
        order = KINDS.index(kind)
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    assign = F.filter(matches(text, ASSIGN), lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 1)) >= 6)
    known = F.concat(labelled(assign, "assign"), labelled(matches(text, ACCESS, "AKIA"), "access"), labelled(matches(text, HEX), "hex"))

    def tested(s: Column) -> Column:
        encoding, p = F.lit(len(ENCODINGS) - 1), _randomness(s["found"], ENCODINGS[-1][1])
        for i, (form, alphabet) in reversed(list(enumerate(ENCODINGS[:-1]))):
            fits = s["found"].rlike(form)
            encoding, p = F.when(fits, i).otherwise(encoding), F.when(fits, _randomness(s["found"], alphabet)).otherwise(p)
        length = F.least(F.floor(F.log2(F.length(s["found"]) / 10.0) * 2), F.lit(12)).cast("int")
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), encoding.alias("encoding"), length.alias("length"), p.alias("p"))

    return docs.select(*keep, F.array_sort(known).alias("base"), F.transform(matches(text, LONG), tested).alias("mixed"))


def discovery_limits(found: DataFrame, share: float = FALSE_DISCOVERIES) -> dict[tuple[int, int], float]:
    """For each encoding and length class, the chance p up to which strings
    count as not random (Benjamini-Hochberg over steps of p, so that the
    driver sees a bounded table however many strings there are)."""
    steps = (
        found.select(F.explode_outer("mixed").alias("m"))
        .where("m IS NOT NULL")
        .groupBy("m.encoding", "m.length", F.least(F.floor(-F.log2(F.greatest("m.p", F.lit(1e-60))) * 4), F.lit(800)).alias("step"))
        .count()
        .collect()
    )
    classes: dict[tuple[int, int], dict[int, int]] = {}
    for r in steps:
        classes.setdefault((r["encoding"], r["length"]), {})[r["step"]] = r["count"]
    limits = {}
    for key, counts in classes.items():
        tests, below, limits[key] = sum(counts.values()), 0, 0.0
        for step in sorted(counts, reverse=True):
            below += counts[step]
            if 2 ** (-step / 4) <= share * below / tests:
                limits[key] = 2 ** (-step / 4)
    return limits


def secret_spans(docs: DataFrame) -> DataFrame:
    """Secrets of each document.

    ``docs`` has doc_id and text (null: empty); other columns are ignored.
    Returns doc_id, base and spans: arrays of structs with kind, start, end
    (code points, end exclusive), by start, then kind. ``base`` has the known
    forms: assignments to names such as password or token, access keys and
    long hexadecimal strings. ``spans`` adds random strings that overlap none
    of these."""
    found = stored(candidates(docs, "doc_id"), "secrets")
    limits = discovery_limits(found)

    def random(m: Column) -> Column:
        limit = F.lit(0.0)
        for (encoding, length), p in limits.items():
            if p:
                limit = F.when((m["encoding"] == encoding) & (m["length"] == length), p).otherwise(limit)
        apart = ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))
        return (m["p"] > limit) & apart

    order = KINDS.index("random")
    more = F.transform(
        F.filter("mixed", random),
        lambda m: F.struct(m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), F.lit("random").alias("kind")),
    )
    return found.select("doc_id", "base", F.array_sort(F.concat("base", more)).alias("spans"))
