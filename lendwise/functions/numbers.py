"""Parsing numbers out of raw text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regexes; \z anchors at the very end so a trailing line break fails.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Optional sign, digits with an optional fraction or a fraction alone,
# optional exponent, nothing else.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TRUE_TEXTS = ("True", "TRUE", "true")
FALSE_TEXTS = ("False", "FALSE", "false")
FIRST_DIGITS = r"[0-9]+"


def parse_decimal(c: Column) -> Column:
    """The text as a double when it is plain numeric text, else null.

    ``1e3`` gives 1000.0; ``13.5%``, ``1,000``, ``0.12d`` and ``NaN`` give
    null (Spark's own cast would accept some of these, so it is guarded).
    """
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def parse_integer(c: Column) -> Column:
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("long"))


def parse_boolean(c: Column) -> Column:
    return F.when(c.isin(*TRUE_TEXTS), F.lit(True)).when(c.isin(*FALSE_TEXTS), F.lit(False))


def first_number(c: Column) -> Column:
    """The first run of ASCII digits as a double: `` 36 months`` gives 36.0."""
    digits = F.regexp_extract(c, FIRST_DIGITS, 0)
    return F.when(digits != "", digits.try_cast("double"))


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when the denominator is 0 or null."""
    return F.when(den != 0, num.cast("double") / den)
