"""Laws the jobs must keep, checked on small generated inputs that include odd rows:
NULL lines, empty and blank lines, repeated lines, hot keys and irregular separators."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linework.operators import aggregate, ordering, parse, text

LINE_SCHEMA = "line_id bigint, path string, offset bigint, line string"
SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))

WORDS = st.sampled_from(["the", "The", "THE", "be,", "a:b", "é", "é", "類", "x y", "​", "7"])
SEPS = st.sampled_from([" ", "  ", "\t", "\f", " \t "])


@st.composite
def lines(draw):
    words = draw(st.lists(WORDS, max_size=6))
    out = ""
    for w in words:
        out += draw(SEPS) + w if out or draw(st.booleans()) else w
    return out + (draw(SEPS) if draw(st.booleans()) else "")


ROWS = st.lists(
    st.tuples(st.sampled_from(["a/D0.txt", "b/D0.txt", "c/D1 x.txt", "D2.txt"]),
              st.one_of(st.none(), st.just(""), lines())),
    min_size=0, max_size=25,
)


def _frame(spark, rows):
    data = [(i, p, i * 10, l) for i, (p, l) in enumerate(rows)]
    return spark.createDataFrame(data, LINE_SCHEMA)


def _tokens(line):
    return [t for t in re.split("[ \t\n\r\f]+", line) if t] if line is not None else []


@SETTINGS
@given(rows=ROWS)
def test_counts_sum_to_tokens_and_tf_to_counts(spark, rows):
    df = _frame(spark, rows)
    counts = {r.word: r.n for r in aggregate.count_by_key(text.tokenize(df), "word").collect()}
    expected = Counter(t for _, l in rows for t in _tokens(l))
    assert counts == dict(expected)
    tf = text.term_frequency(text.with_document(df))
    per_word = Counter()
    for r in tf.collect():
        assert r.tf >= 1
        per_word[r.word] += r.tf
    assert per_word == expected
    docs = {r.word: r.df for r in text.document_frequency(tf).collect()}
    for word, n in docs.items():
        assert 1 <= n <= min(3, expected[word])


@SETTINGS
@given(rows=ROWS)
def test_posting_lists_are_sorted_and_complete(spark, rows):
    df = text.with_document(_frame(spark, rows))
    lists = text.posting_lists(text.term_frequency(df)).collect()
    for r in lists:
        docs = [e.doc for e in r.postings]
        assert docs == sorted(docs, key=lambda d: d.encode()) and len(set(docs)) == len(docs)
    rendered = text.posting_lists(text.term_frequency(df)).select(
        "word", text.render_postings("postings").alias("p")
    )
    for r in rendered.collect():
        assert r.p.endswith(";") and all(":" in e for e in r.p[:-1].split(";"))


@SETTINGS
@given(rows=ROWS)
def test_distinct_lines_idempotent_and_complete(spark, rows):
    df = _frame(spark, rows)
    once = aggregate.distinct_lines(df)
    twice = aggregate.distinct_lines(once)
    a = sorted(r.line for r in once.collect())
    assert a == sorted(r.line for r in twice.collect())
    assert a == sorted({l for _, l in rows if l is not None})


PAIR_LINES = st.lists(
    st.one_of(
        st.none(),
        st.sampled_from(["", " ", "20 9", "20 10", "3", "1 1 20 100", "20 9 junk", "3 x",
                         "x 9", "3 2147483648", "-0 +7", "007 -2147483648", "1 2 3", "\t5\t6\t"]),
    ),
    max_size=30,
)


def _lines_frame(spark, values):
    return spark.createDataFrame([(i, "p/f.txt", i, v) for i, v in enumerate(values)], LINE_SCHEMA)


@SETTINGS
@given(values=PAIR_LINES)
def test_parsers_and_validators_partition_the_lines(spark, values):
    df = _lines_frame(spark, values)
    nonblank = {i for i, v in enumerate(values) if v is not None and v.strip(" \t\f") != ""}
    for parser, validator in [
        (parse.parse_first_pair, parse.validate_first_pairs),
        (parse.parse_last_pair, parse.validate_last_pairs),
        (parse.parse_scores, parse.validate_score_lines),
    ]:
        parsed = {r.line_id for r in parser(df).collect()}
        bad = {r.line_id for r in validator(df).collect()}
        assert not parsed & bad
        if parser is not parse.parse_scores:
            assert parsed | bad == nonblank


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.sampled_from(
    ["", "0", "0", "0", "+9", "009", "-0", " 5", "5 ", "\t", "1e3", "12.0", "0x1F", "１２",
     "−1", "2147483647", "-2147483648", "2147483648"])), max_size=40))
def test_ranked_values_laws(spark, values):
    df = _lines_frame(spark, values)
    ranked = ordering.rank_values(parse.parse_ints(df, keep=())).collect()
    ranks = sorted(r.rank for r in ranked)
    assert ranks == list(range(1, len(ranks) + 1))
    by_rank = sorted(ranked, key=lambda r: r.rank)
    assert [r.value for r in by_rank] == sorted(r.value for r in ranked)
    valid = [v for v in values if v is not None and re.fullmatch(r"[+-]?[0-9]+", v)
             and -(2**31) <= int(v) < 2**31]
    assert sorted(r.value for r in ranked) == sorted(int(v) for v in valid)
    bad = {r.line for r in parse.validate_number_lines(df).collect()}
    assert bad == {v for v in values if v not in (None, "") and v not in valid}


PAIR_TOKENS = st.sampled_from(
    ["ann", "7", "-3", "+4", "00012", "x\x0b", "\x0b5", "٣", "+", "-+1", "2147483647",
     "2147483648", "-2147483648", "99999999999999999999", "李"]
)
TOKEN_LINES = st.lists(
    st.tuples(st.lists(PAIR_TOKENS, max_size=7), SEPS, st.booleans()).map(
        lambda t: (t[1] if t[2] else "") + t[1].join(t[0]) + (t[1] if t[2] else "")
    ),
    max_size=12,
)


def _strict_value(token):
    if re.fullmatch("[+-]?[0-9]+", token) and -(2**31) <= int(token) < 2**31:
        return int(token)
    return None


@given(values=TOKEN_LINES)
@SETTINGS
def test_pair_parsers_agree_with_a_token_by_token_reading(spark, values):
    df = spark.createDataFrame([(i, "p", 0, v) for i, v in enumerate(values)], LINE_SCHEMA)
    want_scores, want_last = [], []
    for i, line in enumerate(values):
        t = [x for x in re.split("[ \t\n\r\f]+", line) if x]
        scores = [_strict_value(x) for x in t[1::2]]
        if len(t) % 2 == 0 and None not in scores:
            want_scores += [(i, n, s) for n, s in zip(t[0::2], scores)]
        ints = [_strict_value(x) for x in t]
        if t and len(t) % 2 == 0 and None not in ints:
            want_last.append((i, ints[-2], ints[-1]))
    got_scores = sorted(tuple(r) for r in parse.parse_scores(df).collect())
    got_last = sorted(tuple(r) for r in parse.parse_last_pair(df).collect())
    assert got_scores == sorted(want_scores)
    assert got_last == sorted(want_last)
