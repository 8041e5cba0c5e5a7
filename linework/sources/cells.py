"""Versioned wide-column cell tables stored as Parquet.

A cell table holds rows ``(row_key, family, qualifier, ts, value)``: one version of one
cell per row, the value as text. A NULL value is no cell. Writes append new versions,
and readers resolve each cell to its newest version, so a later write (larger ``ts``)
supersedes an earlier one whatever the order in which the files were written.

On disk a table is a Parquet directory partitioned by ``family``, so scanning one family
reads only that family's files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.sources.text_out import check_no_overlap

CELL_SCHEMA = "row_key STRING, qualifier STRING, ts BIGINT, value STRING, family STRING"
CELL_COLUMNS = ["row_key", "family", "qualifier", "ts", "value"]


def read_cell_table(spark: SparkSession, table: str) -> DataFrame:
    """Every stored version of every cell of a table written by this module."""
    return spark.read.schema(CELL_SCHEMA).parquet(table).select(*CELL_COLUMNS)


def snapshot(cells: DataFrame, families: Sequence[str] | None = None) -> DataFrame:
    """The newest non-NULL version of each cell: one row per (row_key, family, qualifier).

    ``ts`` is the largest version among the cell's non-NULL rows and ``value`` that
    version's value. Exact repeats count once; an older version written later never
    wins. With ``families``, only those families are read.
    """
    live = cells.where(F.col("value").isNotNull())
    if families is not None:
        live = live.where(F.col("family").isin(list(families)))
    newest = F.max(F.struct("ts", "value")).alias("newest")
    return live.groupBy("row_key", "family", "qualifier").agg(newest).select(
        "row_key", "family", "qualifier", "newest.ts", "newest.value"
    )


def scan_cells(cells: DataFrame, family: str) -> DataFrame:
    """The current state of one column family: the newest value of each of its cells."""
    return snapshot(cells, [family])


def to_cells(
    df: DataFrame,
    row_key: Column | str,
    family: str,
    columns: Mapping[str, Column | str],
    ts: Column | int,
) -> DataFrame:
    """Turn result rows into cells: one per (row, qualifier) with a non-NULL value.

    ``columns`` maps each qualifier to the column that holds its value; numbers are
    stored as their decimal text.
    """
    key = F.col(row_key) if isinstance(row_key, str) else row_key
    entries = [
        F.struct(
            F.lit(q).alias("qualifier"),
            (F.col(c) if isinstance(c, str) else c).cast("string").alias("value"),
        )
        for q, c in columns.items()
    ]
    version = F.lit(ts) if isinstance(ts, int) else ts
    return (
        df.select(
            key.cast("string").alias("row_key"),
            version.cast("bigint").alias("ts"),
            F.inline(F.array(*entries)),
        )
        .where(F.col("value").isNotNull())
        .select("row_key", F.lit(family).alias("family"), "qualifier", "ts", "value")
    )


def _write(cells: DataFrame, table: str, mode: str) -> None:
    (
        cells.select("row_key", "qualifier", "ts", "value", "family")
        .write.partitionBy("family")
        .mode(mode)
        # An overwrite drops every family, whatever the session's default is.
        .option("partitionOverwriteMode", "static")
        .parquet(table)
    )


def put_cells(
    df: DataFrame,
    table: str,
    row_key: Column | str | None = None,
    family: str | None = None,
    columns: Mapping[str, Column | str] | None = None,
    ts: Column | int | None = None,
) -> None:
    """Append cells as new versions, keeping every earlier version.

    ``df`` holds cells (``row_key, family, qualifier, ts, value``), or result rows when
    ``row_key``, ``family``, ``columns`` and ``ts`` say how to turn them into cells (see
    :func:`to_cells`). A put supersedes an earlier version only if its ``ts`` is larger;
    NULL values are not written, so they never hide an older value.
    """
    if row_key is not None:
        if family is None or columns is None or ts is None:
            raise ValueError("row_key needs family, columns and ts")
        df = to_cells(df, row_key, family, columns, ts)
    _write(df.where(F.col("value").isNotNull()), table, "append")


def replace_table(cells: DataFrame, table: str, inputs: Sequence[str] = ()) -> None:
    """Drop and recreate a cell table so that only ``cells`` remain, all families.

    An empty ``cells`` leaves an empty but readable table. A target that is also an
    input is refused.
    """
    check_no_overlap(table, inputs)
    _write(cells.where(F.col("value").isNotNull()), table, "overwrite")
