"""Writers for tab-separated text output.

Output is UTF-8, one line per row, ended by LF, with no header, quoting or escaping.
Sorted output is range-partitioned, so part files read in name order continue the
key order, and each part file is written by one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions import key_value_line
from linework.session import full_path, output_partitions

# Spark names part files part-NNNNN with at least five digits; past 99,999 partitions
# a sixth digit would break the name order, so sorted output stays below that.
MAX_SORTED_PARTS = 99_999


def check_no_overlap(output: str, inputs: Iterable[str]) -> None:
    """Refuse an output location that is, contains or lies inside an input location.

    Overwriting a location that the job also reads would delete its input before it is
    read. Paths are compared in full, so ``/data`` and ``hdfs://host/data`` are one place
    where that host is the default file system.
    """
    spark = SparkSession.active()
    out = full_path(spark, output).rstrip("/")
    for src in inputs:
        s = full_path(spark, src).rstrip("/")
        if out == s or s.startswith(out + "/") or out.startswith(s + "/"):
            raise ValueError(f"output {output!r} overlaps input {src!r}")


def write_lines(
    df: DataFrame,
    path: str,
    line: Column | str,
    mode: str = "error",
    inputs: Sequence[str] = (),
) -> None:
    """Write one text line per row. ``mode`` is ``"error"`` (refuse an existing target)
    or ``"overwrite"`` (replace the whole earlier output)."""
    if mode not in ("error", "overwrite"):
        raise ValueError(f"unsupported write mode {mode!r}")
    check_no_overlap(path, inputs)
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.alias("value")).write.mode(mode).text(path)


def write_kv_text(
    df: DataFrame,
    path: str,
    key: Column | str,
    value: Column | str,
    mode: str = "error",
    inputs: Sequence[str] = (),
) -> None:
    """Write ``key<TAB>value`` lines; an empty value keeps its tab, a NULL value drops it.

    Fails, writing nothing, if ``path`` exists (``mode="error"``).
    """
    write_lines(df, path, key_value_line(key, value), mode=mode, inputs=inputs)


def replace_output(
    df: DataFrame,
    path: str,
    key: Column | str,
    value: Column | str,
    inputs: Sequence[str] = (),
) -> None:
    """Re-runnable :func:`write_kv_text`: the earlier output directory is replaced whole.

    The commit is Spark's: a run stopped part-way leaves no committed files, and the
    next run replaces whatever it left.
    """
    write_kv_text(df, path, key, value, mode="overwrite", inputs=inputs)


def write_sorted_lines(
    df: DataFrame,
    path: str,
    line: Column | str,
    order_by: Sequence[Column | str],
    mode: str = "overwrite",
    inputs: Sequence[str] = (),
    parts: int | None = None,
    arranged: bool = False,
) -> None:
    """Write one line per row in ascending ``order_by`` order, over several part files.

    The rows are range-partitioned on the sort keys into ``parts`` partitions (the
    session's shuffle partitions by default), so each part file is sorted and the name
    order of the part files continues the key order. A fixed partition count keeps
    adaptive execution from merging them. ``arranged`` rows are range-partitioned on the first
    sort key already and are only sorted within their partitions.
    """
    if parts is None:
        parts = output_partitions(df.sparkSession)
    if not 1 <= parts <= MAX_SORTED_PARTS:
        raise ValueError(f"parts must be from 1 to {MAX_SORTED_PARTS}, not {parts}")
    col = F.col(line) if isinstance(line, str) else line
    ranged = df if arranged else df.repartitionByRange(parts, *order_by)
    ordered = ranged.sortWithinPartitions(*order_by)
    check_no_overlap(path, inputs)
    if mode not in ("error", "overwrite"):
        raise ValueError(f"unsupported write mode {mode!r}")
    ordered.select(col.alias("value")).write.mode(mode).text(path)


def write_single_sorted_file(
    df: DataFrame,
    path: str,
    line: Column | str,
    order_by: Sequence[Column | str],
    mode: str = "overwrite",
    inputs: Sequence[str] = (),
) -> None:
    """Write exactly one text file, in ascending ``order_by`` order.

    One file needs one writer, so a single task sorts all rows, spilling to disk, and
    writes them; its order does not depend on where the rows came from. Use
    :func:`write_sorted_lines` for output that outgrows one task.
    """
    check_no_overlap(path, inputs)
    if mode not in ("error", "overwrite"):
        raise ValueError(f"unsupported write mode {mode!r}")
    col = F.col(line) if isinstance(line, str) else line
    ordered = df.repartition(1).sortWithinPartitions(*order_by)
    ordered.select(col.alias("value")).write.mode(mode).text(path)
