"""Differences between two versions of a result table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keyed(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """One row for each key with its other columns as ``name``; fails if a key occurs twice."""
    values = F.struct(*[rows[f"`{c}`"] for c in rows.columns if c not in keys], F.lit(True).alias("_present"))
    grouped = rows.groupBy(*[rows[f"`{k}`"] for k in keys]).agg(F.count(F.lit(1)).alias("_n"), F.first(values).alias("_values"))
    twice = F.raise_error(F.concat(F.lit(f"a key occurs twice in the {name} result: "), F.to_json(F.struct(*[f"`{k}`" for k in keys]))))
    return grouped.select(*[f"`{k}`" for k in keys], F.when(F.col("_n") == 1, F.col("_values")).otherwise(twice).alias(name))


def compare_results(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(*keys, change, before, after)``: every row that was added, removed or changed.

    Both results have the same columns and each key once; null keys are equal. ``before`` and ``after`` are structs
    of the columns that are no keys, NULL where the row is missing. Equal rows, and the same columns in another order, are no change.
    """
    if set(before.columns) != set(after.columns):
        raise ValueError(f"the results have different columns: {before.columns} and {after.columns}")
    old = _keyed(before, keys, "before").alias("old")
    new = _keyed(after.select(*[after[f"`{c}`"] for c in before.columns]), keys, "after").alias("new")
    same_key = F.lit(True)
    for key in keys:
        same_key = same_key & F.col(f"old.`{key}`").eqNullSafe(F.col(f"new.`{key}`"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed")
    change = change.when(~F.col("before").eqNullSafe(F.col("after")), "changed")
    joined = old.join(new, same_key, "full")
    # A null key is taken from the side that has the row.
    key = [F.when(F.col("before").isNull(), F.col(f"new.`{k}`")).otherwise(F.col(f"old.`{k}`")).alias(k) for k in keys]
    return joined.select(*key, change.alias("change"), "before", "after").where("change IS NOT NULL").select(
        *[f"`{k}`" for k in keys], "change", F.col("before").dropFields("_present").alias("before"), F.col("after").dropFields("_present").alias("after")
    )
