"""Approximate answers from mergeable sketches: distinct counts, heavy hitters, quantiles.

Each sketch is built per task and merged, so only sketches cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the HyperLogLog sketch size: 65,536 slots, a relative standard error of about
# 0.4%, so a 2% bound is five standard errors. A sketch stays under 64 KiB.
DISTINCT_LG_K = 16
SKETCH_BUCKETS = 16

# Percentile sketch accuracy: rank error at most N / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, column: Column | str, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """One row ``(approx_distinct)``: the estimated number of distinct non-NULL values.

    Values are sketched by hash bucket and the buckets' sketches are merged. The estimate of
    a merged sketch follows from its slots alone, so it does not depend on row order or on
    how rows are split.
    """
    c = F.col(column) if isinstance(column, str) else column
    bucket = F.pmod(F.xxhash64(c), F.lit(SKETCH_BUCKETS))
    sketches = df.groupBy(bucket.alias("bucket")).agg(F.hll_sketch_agg(c, lg_k).alias("sketch"))
    return sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("approx_distinct"))


def frequent_items(
    counts: DataFrame,
    item: str,
    count: str,
    min_share: float,
    report_share: float | None = None,
) -> DataFrame:
    """``(item, share)`` for items whose share of the total count reaches ``min_share``.

    ``counts`` holds one row per item with its count (a partial-aggregated count, so
    it is as large as the vocabulary, spread by key). The total comes from a scalar
    subquery. ``report_share`` (default ``min_share``) is the cut applied; a cut below
    ``min_share`` adds margin for estimated counts.
    """
    cut = min_share if report_share is None else report_share
    total = counts.select(F.sum(count)).scalar()
    share = (F.col(count) / total).alias("share")
    return counts.select(item, share).where(F.col("share") >= F.lit(cut))


def value_quantiles(
    df: DataFrame,
    value: str,
    percents: range = range(1, 100),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """``(pct, value)`` for each percent: a value whose rank is within ``N / accuracy``
    of ``pct * N / 100``. No row when there is no non-NULL value."""
    fractions = [p / 100 for p in percents]
    quantiles = F.percentile_approx(value, fractions, accuracy)
    pcts = F.array(*[F.lit(p) for p in percents])
    row = df.where(F.col(value).isNotNull()).agg(quantiles.alias("_q"))
    pairs = F.arrays_zip(pcts.alias("pct"), F.col("_q").alias("value"))
    return (
        row.where(F.col("_q").isNotNull())
        .select(F.inline(pairs))
        .select(F.col("pct").cast("int").alias("pct"), F.col("value").cast(df.schema[value].dataType).alias("value"))
    )
