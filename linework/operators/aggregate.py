"""Counts, truncated integer means, de-duplication and per-key value lists.

All of these are hash aggregates with a partial aggregate on each task before the
shuffle, so a hot key costs one row per task on the wire, not one row per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact sums of 32-bit ints: the high and low 16-bit halves of each value are summed as
# 64-bit longs (exact for up to 2^47 rows per key) and recombined as a decimal once per
# key. Plain long sums could overflow on a hot key at very large scale, and decimal
# sums over every row cost several times more.
_HALF = 16
_EXACT = "decimal(38,0)"


def exact_sum(value: Column | str, narrow: bool = True) -> Column:
    """Aggregate: the exact sum of ``value`` as ``decimal(38,0)``.

    ``narrow`` values are 32-bit or smaller ints (split into halves, long arithmetic
    only); otherwise the values are summed as decimals.
    """
    v = F.col(value) if isinstance(value, str) else value
    if not narrow:
        return F.sum(v.cast(_EXACT))
    high = F.sum(F.shiftright(v.cast("int"), _HALF).cast("bigint"))
    low = F.sum(v.cast("int").bitwiseAND(0xFFFF).cast("bigint"))
    return high.cast(_EXACT) * (1 << _HALF) + low.cast(_EXACT)


def count_by_key(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """``(key, n)``: occurrences of each exact non-NULL key."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(name))
    )


def truncated_mean(value: Column | str, narrow: bool = True) -> Column:
    """Aggregate: exact sum divided by count, truncated toward zero (-7/2 gives -3).

    NULL when there is no non-NULL value.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.call_function("div", exact_sum(v, narrow), F.count(v))


def _narrow(df: DataFrame, value: str) -> bool:
    return isinstance(df.schema[value].dataType, (T.ByteType, T.ShortType, T.IntegerType))


def average_by_key(
    df: DataFrame, key: str, value: str, name: str = "average"
) -> DataFrame:
    """``(key, average)``: truncated integer mean of ``value`` per non-NULL key."""
    return (
        df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key)
        .agg(truncated_mean(value, _narrow(df, value)).alias(name))
    )


def global_average(
    df: DataFrame, value: str, label: str = "all", name: str = "average"
) -> DataFrame:
    """``(label, average)``: one truncated mean over the whole input, under a constant
    label. Empty input gives no row, not a row of NULLs."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(F.lit(label).alias("label"))
        .agg(truncated_mean(value, _narrow(df, value)).alias(name))
    )


def distinct_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """``(line)``: each distinct non-NULL line once, compared exactly."""
    return df.select(line).where(F.col(line).isNotNull()).distinct()


def sorted_values_by_key(
    df: DataFrame, key: str, value: str, name: str = "values"
) -> DataFrame:
    """``(key, values)``: every value of each key, duplicates kept, ascending.

    Values are first counted per (key, value), so the shuffle carries one row per
    distinct pair and a hot key's list is rebuilt from its distinct values only.
    """
    counted = df.where(F.col(key).isNotNull()).groupBy(key, value).agg(
        F.count(F.lit(1)).alias("_n")
    )
    grouped = counted.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(value, "_n"))).alias("_runs")
    )
    expanded = F.flatten(
        F.transform("_runs", lambda r: F.array_repeat(r[value], r["_n"].cast("int")))
    )
    return grouped.select(key, expanded.alias(name))
