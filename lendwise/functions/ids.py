"""Repairing borrower ids that were written out as Python bytes literals.

Raw ids look like ``b'\\x8fCU-0000000123_'``: the printed form of a byte
string, with stray bytes around the real id. The real id is the ASCII
letters and digits of the bytes the literal denotes, in order, case kept.

Everything is a column expression, so repair runs inside Spark's generated
code with no Python worker. Ids whose escapes can only denote punctuation,
control or non-ASCII bytes (nearly all of them) take a single
``regexp_replace``; ids with an escape that may denote a letter or digit
(``\\x41``, octal ``\\101``) or an unknown escape (``\\q`` keeps ``q``) are
decoded token by token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole single- or double-quoted bytes literal: ASCII other than NUL,
# line breaks, the backslash and the closing quote, or an escape (\xHH, or
# a backslash and any ASCII character but x). The possessive loop runs
# without backtracking, so long values cost linear time and no stack.
_SINGLE_LITERAL = r"^b'(?:[\x01-\x09\x0b\x0c\x0e-\x26\x28-\x5b\x5d-\x7f]|\\x[0-9A-Fa-f]{2}|\\[\x01-\x77\x79-\x7f])*+'\z"
_DOUBLE_LITERAL = r'^b"(?:[\x01-\x09\x0b\x0c\x0e-\x21\x23-\x5b\x5d-\x7f]|\\x[0-9A-Fa-f]{2}|\\[\x01-\x77\x79-\x7f])*+"\z'
# Tokens of a literal's body: hex escape, octal escape, one-byte named
# escape (including a backslash-newline continuation), or one character.
_TOKEN = r"(?s)\\x[0-9A-Fa-f]{2}|\\[0-7]{1,3}|\\[\\'\"abfnrtv\n]|."
# Escapes that may denote an ASCII letter or digit, or that keep their
# character; bodies without any of these take the fast path.
_NEEDS_DECODING = (
    r"\\(?:x(?:3[0-9]|4[1-9A-Fa-f]|5[0-9Aa]|6[1-9A-Fa-f]|7[0-9Aa])|[0-7]|[^\\'\"abfnrtvx\n])"
)
_FAST_DROP = r"\\x[0-9A-Fa-f]{2}|\\[\\'\"abfnrtv\n]|[^A-Za-z0-9]"


def _body(c: Column) -> Column:
    return c.substr(F.lit(3), F.length(c) - 3)


def is_bytes_literal(c: Column) -> Column:
    """True when the text is ``b`` followed by a valid single- or
    double-quoted Python bytes literal; false otherwise (also for null)."""
    return F.coalesce(c.rlike(_SINGLE_LITERAL) | c.rlike(_DOUBLE_LITERAL), F.lit(False))


def _decode_token(t: Column) -> Column:
    hex_code = F.conv(t.substr(3, 2), 16, 10).cast("long")
    oct_code = F.pmod(F.conv(t.substr(2, 3), 8, 10).cast("long"), F.lit(256))
    return (
        F.when(t.startswith("\\x") & (F.length(t) == 4), F.char(hex_code))
        .when(t.rlike(r"^\\[0-7]"), F.char(oct_code))
        .when(F.length(t) == 2, F.lit(""))
        .otherwise(t)
    )


def literal_letters_and_digits(c: Column) -> Column:
    """ASCII letters and digits of the bytes a literal denotes ('' if none).

    Meaningful only where :func:`is_bytes_literal` holds.
    """
    body = _body(c)
    decoded = F.array_join(F.transform(F.regexp_extract_all(body, F.lit(_TOKEN), 0), _decode_token), "")
    slow = F.regexp_replace(decoded, r"[^A-Za-z0-9]", "")
    fast = F.regexp_replace(body, _FAST_DROP, "")
    return F.when(body.rlike(_NEEDS_DECODING), slow).otherwise(fast)


def repair_id(c: Column) -> Column:
    """The clean id of a raw id: null when the text is not a bytes literal
    or keeps no letter or digit."""
    cleaned = literal_letters_and_digits(c)
    return F.when(is_bytes_literal(c) & (cleaned != ""), cleaned)
