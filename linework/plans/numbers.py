"""Jobs over files of one integer per line: parsing, quarantine, the global truncated
mean, the globally ranked sort and approximate percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators import aggregate, approx, ordering, parse
from linework.plans.common import line_table, sql_strict_int, write_quarantine
from linework.session import scratch_path
from linework.sources import load_lines, write_sorted_lines
from linework.sources.lines import table_path

NUMBERS = "number_lines"


def ranked_values(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """``(value, rank)`` of the strict-int lines of ``lines``."""
    values = parse.parse_ints(lines, keep=(), on_error=on_error)
    return ordering.rank_values(values)


def write_ranked_sort(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    fmt: str = "auto",
    on_error: str = "drop",
) -> DataFrame:
    """Write ``value<TAB>rank`` lines in rank order, replacing any earlier output, and
    the malformed lines to ``quarantine``. Returns the ranked rows, checkpointed."""
    lines = load_lines(spark, source, fmt)
    write_quarantine(parse.validate_number_lines(lines), quarantine, [source])
    ranked = ranked_values(lines, on_error).checkpoint(eager=True)
    write_sorted_lines(
        ranked,
        output,
        F.concat_ws("\t", F.col("value").cast("string"), F.col("rank").cast("string")),
        ["rank"],
        mode="overwrite",
        inputs=[source, quarantine],
    )
    return ranked


def _numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_table(spark, tables_dir, NUMBERS)


_STRICT_LINE = sql_strict_int("line")


def parse_ints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, value)``: every strict-int line."""
    return parse.parse_ints(_numbers(spark, tables_dir))


PARSE_INTS_SQL = (
    f"SELECT line_id, {_STRICT_LINE} AS value FROM number_lines "
    f"WHERE {_STRICT_LINE} IS NOT NULL"
)


def validate_number_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, path, offset, line)``: lines neither empty nor a strict int."""
    return parse.validate_number_lines(_numbers(spark, tables_dir))


VALIDATE_NUMBER_LINES_SQL = (
    f"SELECT line_id, path, \"offset\", line FROM number_lines "
    f"WHERE line IS NOT NULL AND line <> '' AND {_STRICT_LINE} IS NULL"
)


def global_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(label, average)``: the truncated mean of all valid numbers, labelled ``all``;
    no row when no line is valid."""
    values = parse.parse_ints(_numbers(spark, tables_dir), keep=())
    return aggregate.global_average(values, "value", label="all")


GLOBAL_AVERAGE_SQL = (
    f"SELECT 'all' AS label, (sum(v) // count(*))::BIGINT AS average FROM "
    f"(SELECT {_STRICT_LINE} AS v FROM number_lines) WHERE v IS NOT NULL HAVING count(*) > 0"
)


def ranked_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(value, rank)``: runs :func:`write_ranked_sort` on the number table into a fresh
    location."""
    output = scratch_path(spark, "ranked-sort")
    quarantine = scratch_path(spark, "ranked-sort-quarantine")
    return write_ranked_sort(
        spark, table_path(tables_dir, NUMBERS), output, quarantine, "table"
    )


RANKED_SORT_SQL = (
    f"SELECT value, row_number() OVER (ORDER BY value)::BIGINT AS rank FROM ({PARSE_INTS_SQL})"
)


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(pct, value)``: approximate percentiles 1..99 of the valid numbers."""
    values = parse.parse_ints(_numbers(spark, tables_dir), keep=())
    return approx.value_quantiles(values, "value")
