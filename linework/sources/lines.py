"""Readers for line records: directories of text files and Parquet line tables.

A line table holds one row per line of a text file: ``line_id``, ``path``, ``offset``
and ``line``. A text directory is read with Spark's line reader, which ends a line at
LF, CR or CRLF and keeps empty lines. Files and folders whose names start with ``_`` or ``.``
are hidden, with all that such a folder holds; every other file is read, whatever its name.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.functions import decoded_file_name
from linework.session import checkpoint_root, encoded_path, files_ending_in

LINE_TABLE_SCHEMA = "line_id BIGINT, path STRING, offset BIGINT, line STRING"

# Splits whose line counts, about 100 bytes each, may be sent whole to every executor.
MAX_BROADCAST_SPLITS = 1_000_000


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet line table (``line_id``, ``path``, ``offset``, ``line``)."""
    return spark.read.schema(LINE_TABLE_SCHEMA).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# Names that Spark leaves out of any listing, as they mark unfinished copies on some file systems.
SKIPPED_ENDING = "._COPYING_"
# A path below the root in which a file or folder has a name that starts with ``_`` or ``.``.
HIDDEN_PATTERN = "(^|/)[_.]"


def _read_text_tree(spark: SparkSession, path: str) -> DataFrame:
    """``(doc, line)`` of every visible file under ``path``.

    Spark's own listing reads names that start with ``_`` and hold a ``=``, so the rule is applied
    to the paths that it reports.
    """
    root = encoded_path(spark, path)
    file_path = F.regexp_replace("_metadata.file_path", "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    below = F.when(F.startswith(file_path, F.lit(root + "/")), F.substr(file_path, F.lit(len(root) + 2)))
    visible = ~F.coalesce(below, F.col("_metadata.file_name")).rlike(HIDDEN_PATTERN)
    lines = spark.read.option("recursiveFileLookup", "true").text(path).where(visible).select(
        decoded_file_name(F.col("_metadata.file_name")).alias("doc"), F.col("value").alias("line")
    )
    # Hadoop's line reader has no such exception and ends lines in the same way. These files are rare, so each is read by itself.
    for name in files_ending_in(spark, path, SKIPPED_ENDING):
        if not re.search(HIDDEN_PATTERN, name):
            rows = spark.sparkContext.textFile(f"{path.rstrip('/')}/{name}").map(lambda line: (line,))
            copied = spark.createDataFrame(rows, "line STRING")
            lines = lines.unionByName(copied.select(F.lit(name.rsplit("/", 1)[-1]).alias("doc"), "line"))
    return lines


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row ``(line)`` per line of every visible file under ``path``, at any depth."""
    return _read_text_tree(spark, path).select("line")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row ``(doc, line)`` per line of every visible file under ``path``.

    ``doc`` is the file's name, exactly as written: spaces, ``+`` and accents are kept.
    """
    return _read_text_tree(spark, path)


def load_lines(spark: SparkSession, path: str, fmt: str = "auto") -> DataFrame:
    """Line records from a Parquet line table or from a directory of text files.

    Text input gets ``path`` (the file name) and ``line``; table input keeps all its
    columns. ``fmt`` is ``"table"``, ``"text"`` or ``"auto"`` (a ``.parquet`` suffix
    means a table).
    """
    if fmt == "auto":
        fmt = "table" if path.rstrip("/").endswith(".parquet") else "text"
    if fmt == "table":
        return read_line_table(spark, path)
    if fmt == "text":
        return read_documents(spark, path).withColumnRenamed("doc", "path")
    raise ValueError(f"unknown input format {fmt!r}")


def read_numbered_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the files directly in ``path`` with their position in reading order.

    Reading order is ascending file name, then each file's lines in the order they
    were written. Returns ``(pos, text)``, ``pos`` from 1.

    Positions come from the physical order of the rows, with no shuffle of the lines.
    A file is read as splits, each wholly inside one task; each line belongs to the
    split it starts in, and a task numbers its rows consecutively in reading order
    (``monotonically_increasing_id``). So a line's index within its split is its number
    minus the split's first number, and its position adds the line counts of all
    earlier splits (by file name, then byte offset). Only the per-split counts, one row
    per split, are aggregated, prefix-summed and joined back.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").alias("text"),
    )
    per_split = raw.groupBy("file", "block").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("lines")
    )
    earlier = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, 0)
    offsets = per_split.select(
        "file",
        "block",
        "first_seq",
        (F.sum("lines").over(earlier) - F.col("lines")).alias("before"),
    )
    # Stored, so that their number is known before the join is planned: sent whole to the
    # tasks, they spare the lines a shuffle.
    checkpoint_root(spark)
    offsets = offsets.checkpoint()
    if offsets.count() <= MAX_BROADCAST_SPLITS:
        offsets = F.broadcast(offsets)
    position = F.col("before") + (F.col("seq") - F.col("first_seq")) + 1
    return raw.join(offsets, ["file", "block"]).select(position.alias("pos"), "text")
