"""Column functions: null tokens, id repair, number parsing, formats."""

import ast
import warnings

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from lendwise.functions.ids import is_bytes_literal, repair_id
from lendwise.functions.numbers import first_number, parse_decimal
from lendwise.functions.patterns import DEFAULT_TEXT_PATTERN, to_java_regex
from lendwise.functions.tokens import NULL_TOKENS, null_token_cells


def _python_repair(raw):
    """Brute force: let Python parse the literal, keep ASCII letters and digits."""
    if raw is None or not raw.startswith("b") or raw.startswith("b'''") or raw.startswith('b"""'):
        return None, False
    try:
        with warnings.catch_warnings():
            warnings.simplefilter("ignore")
            value = ast.literal_eval(raw)
    except Exception:
        return None, False
    if not isinstance(value, bytes):
        return None, False
    kept = "".join(chr(b) for b in value if chr(b).isascii() and chr(b).isalnum())
    return (kept or None), True


def _spark_repair(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    rows = df.select("raw", repair_id(F.col("raw")).alias("clean"), is_bytes_literal(F.col("raw")).alias("lit")).collect()
    return {r["raw"]: (r["clean"], r["lit"]) for r in rows}


def test_repair_examples(spark):
    cases = {
        r"b'\x41\101\q'": "AAq",
        r"b'\\x41'": "x41",
        'b"it\'s"': "its",
        r"b'\xff-'": None,
        "abc": None,
        r"b'\x8fCU-0000000123_'": "CU0000000123",
        "b'\\xe2B_2\\n'": "B2",
    }
    got = _spark_repair(spark, list(cases) + [None])
    for raw, want in cases.items():
        assert got[raw][0] == want, raw
    assert got[None] == (None, False)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.binary(max_size=12), min_size=50, max_size=200), st.lists(st.text(alphabet="b'\"\\x4A1q\n0789é", max_size=10), max_size=100))
def test_repair_matches_python_literals(spark, blobs, texts):
    # Printed byte strings as Python prints them, plus arbitrary texts that
    # may or may not be valid literals.
    values = [repr(b) for b in blobs] + texts + ["b" + t for t in texts]
    got = _spark_repair(spark, values)
    for raw in values:
        want_clean, want_lit = _python_repair(raw)
        assert got[raw] == (want_clean, want_lit), raw


def test_null_tokens(spark):
    rows = [(t,) for t in NULL_TOKENS] + [(" n/a",), ("N/a",), ("None",), (None,)]
    df = null_token_cells(spark.createDataFrame(rows, "v string"))
    out = [r["v"] for r in df.collect()]
    assert out[: len(NULL_TOKENS)] == [None] * len(NULL_TOKENS)
    assert out[len(NULL_TOKENS):] == [" n/a", "N/a", "None", None]


def test_number_parsing(spark):
    df = spark.createDataFrame(
        [("1e3",), ("13.5%",), ("1,000",), ("1.5d",), ("NaN",), (".5",), ("-2",), (" 1",), ("1.",)], "v string"
    )
    got = [r[0] for r in df.select(parse_decimal(F.col("v"))).collect()]
    assert got == [1000.0, None, None, None, None, 0.5, -2.0, None, 1.0]
    terms = spark.createDataFrame([(" 36 months",), ("1.5 years",), ("open",), ("60",), (None,)], "t string")
    assert [r[0] for r in terms.select(first_number(F.col("t"))).collect()] == [36.0, 1.0, None, 60.0, None]


def test_default_pattern_uses_python_white_space(spark):
    import re

    values = ["Fully Paid", "10+ years", "Late (16-30 days)", "a\x1cb", "a\u00a0b", "tab\there", "é"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(F.col("v").rlike(to_java_regex(DEFAULT_TEXT_PATTERN))).collect()]
    want = [re.search(DEFAULT_TEXT_PATTERN, v) is not None for v in values]
    assert got == want


def test_line_ends_follow_python(spark):
    import re

    pattern = "^[A-Z]+$"
    values = ["RENT", "RENT\n", "RENT\r", "RENT ", "RENT\n\n"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(F.col("v").rlike(to_java_regex(pattern))).collect()]
    assert got == [re.search(pattern, v) is not None for v in values]


def test_python_patterns_match_the_same_texts(spark):
    import re

    patterns = {
        r"^[a-z]+\Z": ["abc", "abc\n"],
        r"^\S+$": ["a\x1cb", "ab"],
        r"^[^\S]+$": [" \x1d", "a"],
        r"^[a-z&&b]+$": ["a&b", "a|b"],
        "^[[a-z]+$": ["[ab", "(ab"],
        "^[]a]+$": ["]a", "b"],
        "^(?P<first_part>[a-z]+)-(?P=first_part)$": ["ab-ab", "ab-ba"],
        "^a{,2}$": ["aa", "aaa"],
        "^a{x}$": ["a{x}", "ax"],
        r"^\0?$": ["\x00", "0"],
        "^a(?#one [or more)+$": ["aa", "a(?#"],
        r"^\N{LATIN SMALL LETTER E WITH ACUTE}[\N{DIGIT ONE}]$": ["é1", "e1"],
    }
    for pattern, values in patterns.items():
        df = spark.createDataFrame([(v,) for v in values], "v string")
        got = [r[0] for r in df.select(F.col("v").rlike(to_java_regex(pattern))).collect()]
        assert got == [re.search(pattern, v) is not None for v in values], pattern
    with pytest.raises(re.error, match="not supported"):
        to_java_regex("^(a)?(?(1)b|c)$")
