"""Global ranks, secondary sorts and positions within groups, without single-task windows.

A plain ``row_number()`` over an unpartitioned window moves every row into one task,
and one over ``partitionBy(first)`` moves a hot ``first`` into one task. Here a position
is computed from counts instead:

1. count the rows of each distinct (group, key);
2. bucket the keys by a monotone function with a bounded number of keys per bucket
   (the high 16 bits of an int, or the first characters of a decimal string);
3. prefix-sum the bucket totals within each group, and the key counts within each
   bucket -- every window partition holds at most one bucket's keys or one group's
   buckets;
4. expand each (key, count) back into ``count`` rows with consecutive positions.
   Keys with very many rows are cut into chunks that are spread over the cluster
   before they are expanded.

Equal rows are indistinguishable, so expanding counts reproduces the input multiset
with positions 1..N in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linework.session import checkpoint_root, output_partitions

# Rows of one key expanded by one task; keys above this are cut into chunks first.
CHUNK_ROWS = 1 << 18

# The separator line of the pair report: 17 hyphens.
SEPARATOR = "-----------------"

# Characters of the decimal text that bucket a lexical sort: at most about 1.2 million
# distinct 32-bit values share a 5-character prefix.
LEXICAL_PREFIX = 5


def int_bucket(key: Column | str) -> Column:
    """Monotone bucket of a 32-bit int: its high 16 bits (65,536 buckets of 65,536)."""
    k = F.col(key) if isinstance(key, str) else key
    return F.shiftright(k.cast("int"), 16)


def text_bucket(key: Column | str, prefix: int = LEXICAL_PREFIX) -> Column:
    """Monotone bucket of a string in byte order: its first ``prefix`` characters."""
    k = F.col(key) if isinstance(key, str) else key
    return F.substring(k, 1, prefix)


def place(
    counts: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    weight: str,
) -> DataFrame:
    """Add ``_before``: the total ``weight`` of the keys that precede each row's key in
    its group, in ``order``. ``counts`` holds one row per distinct (group, key)."""
    group = list(group)
    # Counted once: totals, sums within buckets and the result all read the stored counts.
    checkpoint_root(counts.sparkSession)
    counts = counts.checkpoint()
    b = counts.withColumn("_bucket", bucket)
    totals = b.groupBy(*group, "_bucket").agg(F.sum(weight).alias("_btotal"))
    by_bucket = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    if group:
        by_bucket = by_bucket.partitionBy(*group)
    starts = totals.select(
        *group,
        "_bucket",
        (F.sum("_btotal").over(by_bucket) - F.col("_btotal")).alias("_bstart"),
    )
    in_bucket = (
        Window.partitionBy(*group, "_bucket")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within = b.withColumn("_kstart", F.sum(weight).over(in_bucket) - F.col(weight))
    if group:
        joined = within.join(starts, [*group, "_bucket"])
    else:
        # One row per bucket, at most 65,536 rows: safe to broadcast.
        joined = within.join(F.broadcast(starts), ["_bucket"])
    return joined.withColumn("_before", F.col("_bstart") + F.col("_kstart")).drop(
        "_bucket", "_bstart", "_kstart"
    )


def expand(
    placed: DataFrame,
    count: str,
    pos: str,
    first: Column | int = 1,
    spread_by: Sequence[str] = (),
    chunk: int = CHUNK_ROWS,
) -> DataFrame:
    """Turn each row into ``count`` rows with positions ``_before + first`` onward.

    Every row is first cut into chunks of at most ``chunk`` copies (one chunk for most
    rows), which a fixed-size repartition on ``spread_by`` and the chunk number spreads
    over the cluster.
    """
    start = F.col("_before") + (F.lit(first) if isinstance(first, int) else first)
    n = F.col(count)
    parts = output_partitions(placed.sparkSession)
    last_chunk = F.call_function("div", n - 1, F.lit(chunk))
    return (
        placed.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), last_chunk)))
        .withColumn("_lo", start + F.col("_chunk") * chunk)
        .withColumn("_hi", F.least(start + n - 1, F.col("_lo") + chunk - 1))
        .repartition(parts, *spread_by, "_chunk")
        .withColumn(pos, F.explode(F.sequence("_lo", "_hi")))
        .drop("_chunk", "_lo", "_hi", "_before")
    )


def rank_values(
    df: DataFrame, value: str = "value", name: str = "rank", chunk: int = CHUNK_ROWS
) -> DataFrame:
    """``(value, rank)``: every non-NULL int of ``value`` ascending, numbered 1..N.

    Equal values are all kept and take consecutive ranks. Ranks are global whatever
    the number of tasks.
    """
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(value)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    placed = place(counts, [], [value], int_bucket(value), "_n")
    return expand(placed, "_n", name, spread_by=[value], chunk=chunk).select(
        value, F.col(name).cast("bigint").alias(name)
    )


def _pair_counts(df: DataFrame, first: str, second: str) -> DataFrame:
    return (
        df.where(F.col(first).isNotNull() & F.col(second).isNotNull())
        .groupBy(first, second)
        .agg(F.count(F.lit(1)).alias("_n"))
    )


def secondary_sort(
    df: DataFrame,
    first: str = "first",
    second: str = "second",
    name: str = "pos",
    chunk: int = CHUNK_ROWS,
) -> DataFrame:
    """``(first, second, pos)``: pairs ordered by ``first``, then ``second``, both
    numerically; ``pos`` numbers the rows of each ``first`` from 1. Duplicates kept."""
    placed = place(
        _pair_counts(df, first, second), [first], [second], int_bucket(second), "_n"
    )
    return expand(placed, "_n", name, spread_by=[first, second], chunk=chunk).select(
        first, second, F.col(name).cast("bigint").alias(name)
    )


def secondary_sort_lexical(
    df: DataFrame,
    first: str = "first",
    second: str = "second",
    name: str = "pos",
    chunk: int = CHUNK_ROWS,
) -> DataFrame:
    """Like :func:`secondary_sort`, but ``second`` is ordered by its canonical decimal
    text, character by character: -2, 9, 10, 100 sort as -2, 10, 100, 9."""
    text = F.col(second).cast("string")
    counts = _pair_counts(df, first, second).withColumn("_text", text)
    placed = place(counts, [first], ["_text"], text_bucket("_text"), "_n")
    return expand(placed, "_n", name, spread_by=[first, second], chunk=chunk).select(
        first, second, F.col(name).cast("bigint").alias(name)
    )


def pair_report(
    df: DataFrame,
    first: str = "first",
    second: str = "second",
    group: str = "pair",
    separator: str = SEPARATOR,
    chunk: int = CHUNK_ROWS,
) -> DataFrame:
    """``(first, pos, line)``: pairs in numeric order, as ``first<TAB>second`` lines,
    with a separator line before each group.

    ``group="pair"`` puts a separator before each distinct (first, second);
    ``group="first"`` puts one before each distinct ``first``. ``pos`` numbers the
    lines of each ``first`` from 1 in report order.
    """
    counts = _pair_counts(df, first, second)
    line = F.concat_ws("\t", F.col(first).cast("string"), F.col(second).cast("string"))
    if group == "pair":
        weighted = counts.withColumn("_w", F.col("_n") + 1)
        placed = place(weighted, [first], [second], int_bucket(second), "_w")
        separators = placed.select(
            first, (F.col("_before") + 1).alias("pos"), F.lit(separator).alias("line")
        )
        rows = expand(
            placed, "_n", "pos", first=2, spread_by=[first, second], chunk=chunk
        )
    elif group == "first":
        placed = place(counts, [first], [second], int_bucket(second), "_n")
        separators = placed.select(first).distinct().select(
            first, F.lit(1).cast("bigint").alias("pos"), F.lit(separator).alias("line")
        )
        rows = expand(
            placed, "_n", "pos", first=2, spread_by=[first, second], chunk=chunk
        )
    else:
        raise ValueError(f"group must be 'pair' or 'first', not {group!r}")
    data = rows.select(first, "pos", line.alias("line"))
    return separators.unionByName(data).select(
        first, F.col("pos").cast("bigint").alias("pos"), "line"
    )
