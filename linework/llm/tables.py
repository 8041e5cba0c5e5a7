"""Reading, saving and joining tables the way the operators of this package share."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.session import scratch_path

# Rows of a few plain numbers that may be sent whole to every executor.
SMALL_ROWS = 1_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def save(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written to the shared scratch folder and read back.

    Later steps then start from files that any executor can read, so a lost executor
    costs no earlier step, and Spark knows the table's size when it plans a join.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, label)
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def whole_row(frame: DataFrame) -> Column:
    """All columns of ``frame`` as one column ``row``, out of the way of any names that a step adds."""
    return F.struct(*[frame[f"`{c}`"] for c in frame.columns]).alias("row")


def broadcast_if_small(saved: DataFrame, rows: int = SMALL_ROWS) -> DataFrame:
    """``saved``, marked for broadcast if it has at most ``rows`` rows.

    For saved tables of a few plain columns; a larger one is left to Spark, which joins
    it by shuffle and splits skewed partitions.
    """
    return F.broadcast(saved) if saved.count() <= rows else saved


def slices(batches: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The rows of ``batches``, a few at a time: what a task makes of long texts then stays
    small, however large Spark's batches are."""
    for batch in batches:
        for i in range(0, len(batch), rows):
            yield batch.iloc[i : i + rows]
