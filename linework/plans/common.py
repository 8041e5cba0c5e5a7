"""Helpers shared by the jobs: table locations, read-back of text output, SQL fragments.

The SQL fragments are DuckDB expressions shared by the SQL that states each job's
result, which the tests compare each job with; they state the token, identifier and
strict-int rules once.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.sources import read_line_table, table_path
from linework.sources.text_out import check_no_overlap

# DuckDB: the white-space tokens of a line (NULL line, NULL list).
SQL_TOKENS = r"regexp_extract_all(line, '[^ \t\n\r\f]+')"

# DuckDB: the capitalised ASCII identifiers of a line.
SQL_IDENTIFIERS = (
    "list_filter(regexp_extract_all(line, '[A-Za-z0-9_]+'), "
    "lambda x: regexp_matches(x, '^[A-Z]'))"
)

# DuckDB: the last segment of a path, a line's document.
SQL_DOC = "string_split(path, '/')[-1]"


def sql_strict_int(x: str) -> str:
    """DuckDB: the strict int written by expression ``x``, else NULL."""
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END"


def line_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The line table ``name`` of a folder of Parquet tables."""
    return read_line_table(spark, table_path(tables_dir, name))


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a text output as ``(value)``, in no particular order."""
    return spark.read.text(path)


def split_key_value(value: str = "value") -> tuple:
    """``(key, rest)`` of a ``key<TAB>rest`` line, split at the first tab."""
    parts = F.split(F.col(value), "\t", 2)
    return parts.getItem(0), parts.getItem(1)


def write_quarantine(bad: DataFrame, location: str, inputs: list[str]) -> None:
    """Replace the quarantine output at ``location`` with the malformed rows."""
    check_no_overlap(location, inputs)
    bad.write.mode("overwrite").parquet(location)


def now_millis() -> int:
    """Current time in milliseconds since 1970-01-01 UTC: the version of new cells."""
    return int(time.time() * 1000)
