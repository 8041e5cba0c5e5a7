"""Sketch-based answers stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from linework.operators import approx
from linework.plans import access, corpus, numbers
from tests.conftest import duck_for


def test_approx_distinct_lines(spark, sf001):
    got = access.approx_distinct_lines(spark, sf001).first().approx_distinct
    exact = duck_for(sf001).sql(
        "SELECT count(DISTINCT line) FROM access_lines"
    ).fetchall()[0][0]
    assert abs(got - exact) <= 0.02 * exact


def test_approx_distinct_words(spark, sf001):
    got = corpus.approx_distinct_words(spark, sf001).first().approx_distinct
    exact = duck_for(sf001).sql(
        f"SELECT count(DISTINCT w) FROM (SELECT unnest({corpus.SQL_TOKENS}) AS w FROM corpus_lines)"
    ).fetchall()[0][0]
    assert abs(got - exact) <= 0.02 * exact


def test_approx_distinct_large_input(spark):
    df = spark.range(0, 300_000).select((F.col("id") * 31 % 250_000).alias("v"))
    got = approx.approx_distinct(df, "v").first().approx_distinct
    assert abs(got - 250_000) <= 0.02 * 250_000


def test_frequent_words(spark, sf001):
    got = {r.word: r.share for r in corpus.approx_frequent_words(spark, sf001).collect()}
    con = duck_for(sf001)
    shares = dict(
        con.sql(
            f"SELECT w, count(*) / sum(count(*)) OVER () FROM "
            f"(SELECT unnest({corpus.SQL_TOKENS}) AS w FROM corpus_lines) GROUP BY w"
        ).fetchall()
    )
    for word, share in shares.items():
        if share >= 0.001:
            assert word in got
        if share < 0.0005:
            assert word not in got
    for word, share in got.items():
        assert abs(share - shares[word]) <= 0.1 * shares[word]


def test_value_quantiles(spark, sf001):
    rows = numbers.approx_value_quantiles(spark, sf001).orderBy("pct").collect()
    assert [r.pct for r in rows] == list(range(1, 100))
    values = sorted(r[1] for r in duck_for(sf001).sql(numbers.PARSE_INTS_SQL).fetchall())
    n = len(values)
    for r in rows:
        lo = values.index(r.value) + 1
        hi = n - values[::-1].index(r.value)
        target = r.pct * n / 100
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
    assert [r.value for r in rows] == sorted(r.value for r in rows)


def test_value_quantiles_empty(spark):
    df = spark.createDataFrame([], "value int")
    assert approx.value_quantiles(df, "value").count() == 0


def test_distinct_estimate_ignores_order_and_splits(spark):
    values = spark.range(200_000).select(F.xxhash64("id").cast("string").alias("v"))
    tables = [values.coalesce(1), values.orderBy("v").coalesce(1), values.orderBy(F.desc("v")), values.repartition(7)]
    found = {approx.approx_distinct(t, "v").first()[0] for t in tables}
    assert len(found) == 1 and abs(found.pop() - 200_000) <= 4_000
