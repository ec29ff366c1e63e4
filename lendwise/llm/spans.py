"""Places of regular-expression matches, with DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lengths are added up in blocks of this many matches, so that a text with very
# many matches costs time in proportion.
BLOCK = 256
NO_SPANS = "array<struct<start:int,end:int,found:string>>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running(lengths: Column) -> Column:
    """Sum of the lengths up to and including each one."""

    def total(x: Column) -> Column:
        return F.aggregate(x, F.lit(0), lambda a, y: a + y)

    def blocks(n: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(n), F.lit(BLOCK))
        return F.transform(starts, lambda at: F.slice(n, at, F.lit(BLOCK)))

    def add(parts: Column) -> Column:
        before = F.aggregate(
            F.transform(parts, total), F.array(F.lit(0)), lambda sums, y: F.concat(sums, F.array(F.element_at(sums, -1) + y))
        )
        return F.flatten(
            F.zip_with(parts, F.slice(before, 1, F.size(parts)), lambda x, b: F.transform(x, lambda _, i: b + total(F.slice(x, 1, i + 1))))
        )

    return let(let(lengths, blocks), add)


def matches(text: Column, pattern: str, needs: str = "") -> Column:
    """Leftmost matches that do not overlap: an array of structs of start, end
    (code points, end exclusive) and found, in order.

    ``pattern`` is a Java regular expression; ``needs`` a string without which
    no text matches. ``text`` must not be null."""
    none = F.array().cast(NO_SPANS)

    def place(found: Column) -> Column:
        # What lies before a match, and the match.
        between = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        lengths = F.zip_with(found, between, lambda m, g: F.length(m) + F.length(g))
        spans = F.zip_with(
            found, _running(lengths), lambda m, end: F.struct((end - F.length(m)).alias("start"), end.alias("end"), m.alias("found"))
        )
        return F.when(F.size(found) > 0, spans).otherwise(none)

    every = let(F.regexp_extract_all(text, F.lit(pattern), 0), place)
    return F.when(F.contains(text, F.lit(needs)), every).otherwise(none) if needs else every


def joined(spans: Column) -> Column:
    """kind:start:end of each span, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
