"""Column expressions: tokens, identifiers, strict ints and file names."""

from __future__ import annotations

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linework.functions import decoded_file_name, file_name, identifiers, key_value_line, strict_int, tokens


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "text,expected",
    [
        ("+9", 9), ("007", 7), ("-0", 0), ("-2147483648", -(2**31)), ("2147483647", 2**31 - 1),
        ("2147483648", None), (" 5", None), ("5 ", None), ("\t", None), ("1e3", None),
        ("12.0", None), ("0x1F", None), ("１２", None), ("−5", None), ("", None),
        ("+", None), ("5\n", None), (None, None),
    ],
)
def test_strict_int(spark, text, expected):
    assert _one(spark, strict_int, text) == expected


@pytest.mark.parametrize(
    "line,expected",
    [
        ("to be\tor  not", ["to", "be", "or", "not"]),
        ("  lead and trail \f", ["lead", "and", "trail"]),
        ("a b c　d e​f g\u000bh", ["a b", "c　d", "e​f", "g\u000bh"]),
        ("", []),
        ("   ", []),
        (None, None),
    ],
)
def test_tokens(spark, line, expected):
    assert _one(spark, tokens, line) == expected


def test_identifiers(spark):
    line = "Map<Text,Long> m; //类Text 9X _Y a_B IO État FOO_BAR2 x.Y"
    assert _one(spark, identifiers, line) == ["Map", "Text", "Long", "Text", "IO", "FOO_BAR2", "Y"]


def test_file_names(spark):
    assert _one(spark, file_name, "corpus/vol01/D7 copy.txt") == "D7 copy.txt"
    assert _one(spark, decoded_file_name, "D1%20copy+x%20%C3%A9.txt") == "D1 copy+x é.txt"


def test_key_value_line(spark):
    rows = spark.createDataFrame([("k", "v"), ("k", ""), ("k", None)], "k string, v string")
    got = [r.l for r in rows.select(key_value_line("k", "v").alias("l")).collect()]
    assert got == ["k\tv", "k\t", "k"]


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet=" \t\f abcXY:,", max_size=30), min_size=1, max_size=20))
def test_tokens_match_python_split(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "v string")
    got = [r.t for r in df.select(tokens("v").alias("t")).collect()]
    expected = [[t for t in re.split("[ \t\n\r\f]+", x) if t] for x in lines]
    assert got == expected
