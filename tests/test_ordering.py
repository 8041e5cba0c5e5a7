"""Global ranks and secondary sorts against brute-force Python sorts, with tiny chunk
sizes so that the split-and-spread path for hot keys runs too."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linework.operators import ordering

INT32 = st.integers(min_value=-(2**31), max_value=2**31 - 1)
HOT = st.sampled_from([0, 20, -1, 2**31 - 1, -(2**31), 65535, 65536, -65536])
VALUES = st.lists(st.one_of(HOT, INT32), min_size=0, max_size=300)
PAIRS = st.lists(
    st.tuples(st.sampled_from([20, 20, 3, -7]), st.one_of(st.sampled_from([9, 10, 100, -2, 0]), INT32)),
    max_size=200,
)
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SLOW
@given(values=VALUES, chunk=st.sampled_from([1, 3, 1 << 18]))
def test_rank_values_is_row_number(spark, values, chunk):
    df = spark.createDataFrame([(v,) for v in values], "value int")
    rows = ordering.rank_values(df, chunk=chunk).collect()
    got = sorted((r.rank, r.value) for r in rows)
    assert got == list(enumerate(sorted(values), start=1))


def _expected(pairs, key):
    out = []
    for first in sorted({p[0] for p in pairs}):
        seconds = sorted((p[1] for p in pairs if p[0] == first), key=key)
        out += [(first, pos, s) for pos, s in enumerate(seconds, start=1)]
    return sorted(out)


@SLOW
@given(pairs=PAIRS, chunk=st.sampled_from([2, 1 << 18]))
def test_secondary_sorts(spark, pairs, chunk):
    df = spark.createDataFrame(pairs, "first int, second int")
    numeric = ordering.secondary_sort(df, chunk=chunk).collect()
    assert sorted((r.first, r.pos, r.second) for r in numeric) == _expected(pairs, lambda s: s)
    lexical = ordering.secondary_sort_lexical(df, chunk=chunk).collect()
    assert sorted((r.first, r.pos, r.second) for r in lexical) == _expected(
        pairs, lambda s: str(s).encode()
    )


def test_lexical_order_example(spark):
    df = spark.createDataFrame([(1, s) for s in [9, 100, -2, 10]], "first int, second int")
    rows = ordering.secondary_sort_lexical(df).orderBy("pos").collect()
    assert [r.second for r in rows] == [-2, 10, 100, 9]


def test_rank_partition_count_changes_nothing(spark):
    values = [(i % 97 - 40,) for i in range(2000)]
    one = spark.createDataFrame(values, "value int").repartition(1)
    many = spark.createDataFrame(values, "value int").repartition(13)
    a = sorted(tuple(r) for r in ordering.rank_values(one).collect())
    b = sorted(tuple(r) for r in ordering.rank_values(many).collect())
    assert a == b
