"""Row-level views of a versioned student cell table.

A student qualifies when the current state of family ``info`` has a qualifier equal to
``name`` ignoring ASCII case (any value, even empty) and a qualifier exactly ``Age``
whose newest value is a strict int. ``age`` and ``other:Age`` never count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.functions import fail_unless, strict_int
from linework.sources.cells import snapshot

INFO = "info"
AGE = "Age"


_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def is_name_qualifier(qualifier: Column | str, name: str = "name") -> Column:
    """True for a qualifier equal to ``name`` ignoring ASCII case."""
    q = F.col(qualifier) if isinstance(qualifier, str) else qualifier
    return F.translate(q, _UPPER, _LOWER) == name.translate(str.maketrans(_UPPER, _LOWER))


def student_rows(
    cells: DataFrame, family: str = INFO, required: str = "name", value: str = AGE
) -> DataFrame:
    """``(row_key, has_name, age_ts, age_text, age)``: one row per row key of the
    family, with its newest ``Age`` version and whether it has a name cell.

    A non-NULL version always leaves a current cell, so a name exists if any version
    of a name cell does, and the current ``Age`` is the newest ``Age`` version. That
    makes the pivot one aggregate by row key, with partial aggregation before the
    shuffle; case variants of a qualifier never collide as pivoted columns would.
    """
    is_name = is_name_qualifier("qualifier", required)
    is_age = F.col("qualifier") == value
    age = F.max(F.when(is_age, F.struct("ts", "value"))).alias("_age")
    return (
        cells.where(
            (F.col("family") == family) & F.col("value").isNotNull() & (is_name | is_age)
        )
        .groupBy("row_key")
        .agg(F.bool_or(is_name).alias("has_name"), age)
        .select(
            "row_key",
            "has_name",
            F.col("_age.ts").alias("age_ts"),
            F.col("_age.value").alias("age_text"),
            strict_int(F.col("_age.value")).alias("age"),
        )
    )


def select_complete_rows(
    cells: DataFrame,
    required: str = "name",
    value: str = AGE,
    family: str = INFO,
    on_error: str = "drop",
) -> DataFrame:
    """``(row_key, value)``: row keys of ``family`` with a ``required`` cell (its
    qualifier matched ignoring ASCII case, any value) and a strict-int current ``value``
    cell (qualifier matched exactly).

    Row keys whose current ``value`` cell is not a strict int are left out, with or
    without the required cell; ``on_error="fail"`` raises on the first one instead.
    """
    rows = student_rows(cells, family, required, value)
    if on_error == "fail":
        bad = F.col("age_text").isNotNull() & F.col("age").isNull()
        rows = rows.where(
            fail_unless(~bad, F.concat(F.lit(f"bad {value} of "), F.col("row_key")))
        )
    elif on_error != "drop":
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    return rows.where(F.col("has_name") & F.col("age").isNotNull()).select(
        "row_key", F.col("age").alias("value")
    )


def bad_ages(cells: DataFrame) -> DataFrame:
    """``(row_key, ts, value)``: students whose current ``info:Age`` is not a strict int."""
    current = snapshot(cells, [INFO]).where(F.col("qualifier") == AGE)
    return current.where(strict_int(F.col("value")).isNull()).select(
        "row_key", "ts", "value"
    )
