"""Parsers on small made-up lines: parsed rows, validators, and the strict mode."""

from __future__ import annotations

import re

import pytest
from pyspark.errors import PySparkException

from linework.operators import parse, roster

LINES = "line_id bigint, path string, offset bigint, line string"


def _lines(spark, values):
    return spark.createDataFrame([(i, "p/f.txt", i * 4, v) for i, v in enumerate(values)], LINES)


def test_parse_scores(spark):
    df = _lines(spark, ["ann 80", "bob 70 ann 85", "", "  ", None, "李 -3 李 +4", "odd", "x 8.5", "y 085"])
    got = sorted((r.line_id, r.name, r.score) for r in parse.parse_scores(df).collect())
    assert got == [(0, "ann", 80), (1, "ann", 85), (1, "bob", 70), (5, "李", -3), (5, "李", 4), (8, "y", 85)]
    assert sorted(r.line_id for r in parse.validate_score_lines(df).collect()) == [6, 7]


def test_parse_ints(spark):
    df = _lines(spark, ["+9", "007", "-0", "", None, " 5", "2147483648", "-2147483648"])
    got = sorted((r.line_id, r.value) for r in parse.parse_ints(df).collect())
    assert got == [(0, 9), (1, 7), (2, 0), (7, -(2**31))]
    assert sorted(r.line_id for r in parse.validate_number_lines(df).collect()) == [5, 6]


def test_parse_pairs(spark):
    df = _lines(spark, ["20 9", "3", "20 9 junk", "1 1 20 100", "", "3 x", "x 9", "\t-5\t6 "])
    first = sorted((r.line_id, r.first, r.second) for r in parse.parse_first_pair(df).collect())
    assert first == [(0, 20, 9), (1, 3, 0), (2, 20, 9), (3, 1, 1), (7, -5, 6)]
    last = sorted((r.line_id, r.first, r.second) for r in parse.parse_last_pair(df).collect())
    assert last == [(0, 20, 9), (3, 20, 100), (7, -5, 6)]
    assert sorted(r.line_id for r in parse.validate_first_pairs(df).collect()) == [5, 6]
    assert sorted(r.line_id for r in parse.validate_last_pairs(df).collect()) == [1, 2, 5, 6]


def _strict(token):
    if re.fullmatch("[+-]?[0-9]+", token) and -(2**31) <= int(token) < 2**31:
        return int(token)
    return None


def _tokens(line):
    return [t for t in re.split("[ \t\n\r\f]+", line) if t]


# Made-up lines at the token edges: out-of-range and non-ASCII digits, vertical tab and
# no-break space inside tokens, ints in name positions and misaligned pairs.
EDGE_LINES = [
    "a 2147483647 b -2147483648",
    "a 2147483648",
    "a 99999999999999999999",
    "a 00000000000000000000007",
    "a \u0663",
    "a \x0b5",
    "a 5\x0b",
    "a\xa05 6",
    "1 2 3 x",
    "a b 1 2",
    "x 1 y",
    "\f7\r8\n",
    "a -+5",
    "a +",
    "5 5 5 5",
    "-1 -2 +3 +4",
    "1 2 2147483648 1",
]


def test_pair_parsers_match_a_plain_reading(spark):
    df = _lines(spark, EDGE_LINES)
    want_scores, want_last, bad_scores, bad_last = [], [], [], []
    for i, line in enumerate(EDGE_LINES):
        t = _tokens(line)
        values = [_strict(x) for x in t[1::2]]
        if len(t) % 2 == 0 and None not in values:
            want_scores += [(i, n, v) for n, v in zip(t[0::2], values)]
        else:
            bad_scores.append(i)
        ints = [_strict(x) for x in t]
        if t and len(t) % 2 == 0 and None not in ints:
            want_last.append((i, ints[-2], ints[-1]))
        elif t:
            bad_last.append(i)
    scores = sorted((r.line_id, r.name, r.score) for r in parse.parse_scores(df).collect())
    assert scores == sorted(want_scores)
    assert sorted(r.line_id for r in parse.validate_score_lines(df).collect()) == bad_scores
    last = sorted((r.line_id, r.first, r.second) for r in parse.parse_last_pair(df).collect())
    assert last == want_last
    assert sorted(r.line_id for r in parse.validate_last_pairs(df).collect()) == bad_last


@pytest.mark.parametrize(
    "parser,bad",
    [
        (parse.parse_scores, "ann 8.5"),
        (parse.parse_scores, "ann"),
        (parse.parse_ints, " 5"),
        (parse.parse_first_pair, "3 x"),
        (parse.parse_last_pair, "1 2 3"),
    ],
)
def test_strict_mode_raises_even_when_only_counting(spark, parser, bad):
    df = _lines(spark, ["1 2", bad])
    with pytest.raises(PySparkException):
        parser(df, on_error="fail").count()
    with pytest.raises(PySparkException):
        parser(df, on_error="fail").collect()


def test_strict_mode_passes_clean_input(spark):
    df = _lines(spark, ["1 2", "", None, "3 4"])
    assert parse.parse_first_pair(df, on_error="fail").count() == 2
    with pytest.raises(ValueError):
        parse.parse_ints(df, on_error="ignore")


CELLS = "row_key string, family string, qualifier string, ts bigint, value string"


def test_complete_rows_strict_mode(spark):
    # Made-up student cells.
    good = spark.createDataFrame(
        [("s1", "info", "Name", 1, "a"), ("s1", "info", "Age", 1, "20"), ("s2", "info", "Age", 1, "7")], CELLS
    )
    assert [tuple(r) for r in roster.select_complete_rows(good, on_error="fail").collect()] == [("s1", 20)]
    bad = spark.createDataFrame([("s3", "info", "Age", 1, "x"), ("s3", "info", "Age", 0, "5")], CELLS)
    with pytest.raises(PySparkException):
        roster.select_complete_rows(bad, on_error="fail").collect()
    assert roster.select_complete_rows(bad).count() == 0


def test_complete_rows_other_qualifiers(spark):
    cells = spark.createDataFrame(
        [("k", "f", "LABEL", 1, "x"), ("k", "f", "Size", 1, "12"), ("k", "info", "Age", 1, "3")], CELLS
    )
    got = roster.select_complete_rows(cells, required="label", value="Size", family="f").collect()
    assert [tuple(r) for r in got] == [("k", 12)]
