"""Jobs over lines of integers: first and last pairs, their validators, per-first
means, numeric and lexical secondary sorts, and the separator-line pair reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators import aggregate, ordering, parse
from linework.plans.common import SQL_TOKENS, line_table, sql_strict_int, write_quarantine
from linework.session import scratch_path
from linework.sources import load_lines, write_sorted_lines
from linework.sources.lines import table_path

PAIRS = "pair_lines"


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_table(spark, tables_dir, PAIRS)


def write_pair_sort(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    fmt: str = "auto",
    on_error: str = "drop",
) -> DataFrame:
    """Secondary sort of each line's last pair, ``second`` ordered as decimal text.

    Writes ``first<TAB>second`` lines in (first, pos) order, replacing any earlier
    output, and the malformed lines to ``quarantine``. Every input file is read.
    Returns ``(first, second, pos)``, checkpointed.
    """
    lines = load_lines(spark, source, fmt)
    write_quarantine(parse.validate_last_pairs(lines), quarantine, [source])
    pairs = parse.parse_last_pair(lines, keep=(), on_error=on_error)
    ranked = ordering.secondary_sort_lexical(pairs).checkpoint(eager=True)
    line = F.concat_ws("\t", F.col("first").cast("string"), F.col("second").cast("string"))
    write_sorted_lines(
        ranked, output, line, ["first", "pos"], mode="overwrite", inputs=[source, quarantine]
    )
    return ranked


def write_pair_report(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    group: str = "pair",
    fmt: str = "auto",
    on_error: str = "drop",
) -> DataFrame:
    """Numeric secondary sort of each line's first pair, printed with a separator line
    of 17 hyphens before each distinct pair (``group="pair"``) or each distinct first
    (``group="first"``).

    Writes the report lines in (first, pos) order, replacing any earlier output, and
    the malformed lines to ``quarantine``. Returns ``(first, pos, line)``, checkpointed.
    """
    lines = load_lines(spark, source, fmt)
    write_quarantine(parse.validate_first_pairs(lines), quarantine, [source])
    pairs = parse.parse_first_pair(lines, keep=(), on_error=on_error)
    report = ordering.pair_report(pairs, group=group).checkpoint(eager=True)
    write_sorted_lines(
        report, output, "line", ["first", "pos"], mode="overwrite", inputs=[source, quarantine]
    )
    return report


# -- queries over a folder of tables ---------------------------------------------------

_FIRST_PAIR = (
    f"WITH t AS (SELECT line_id, path, \"offset\", line, {SQL_TOKENS} AS tok "
    f"FROM pair_lines WHERE line IS NOT NULL), "
    f"f AS (SELECT *, {sql_strict_int('tok[1]')} AS \"first\", "
    f"CASE WHEN len(tok) >= 2 THEN {sql_strict_int('tok[2]')} ELSE 0 END AS \"second\" "
    f"FROM t WHERE len(tok) > 0), "
    f"fp AS (SELECT line_id, \"first\", \"second\" FROM f "
    f"WHERE \"first\" IS NOT NULL AND \"second\" IS NOT NULL) "
)

_LAST_PAIR = (
    f"WITH t AS (SELECT line_id, path, \"offset\", line, {SQL_TOKENS} AS tok "
    f"FROM pair_lines WHERE line IS NOT NULL), "
    f"l AS (SELECT *, len(tok) % 2 = 0 AND "
    f"len(list_filter(tok, lambda x: {sql_strict_int('x')} IS NULL)) = 0 AS ok "
    f"FROM t WHERE len(tok) > 0), "
    f"lp AS (SELECT line_id, TRY_CAST(tok[-2] AS INTEGER) AS \"first\", "
    f"TRY_CAST(tok[-1] AS INTEGER) AS \"second\" FROM l WHERE ok) "
)


def parse_first_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, first, second)``: the first two ints of each non-blank line."""
    return parse.parse_first_pair(_pairs(spark, tables_dir))


PARSE_FIRST_PAIR_SQL = _FIRST_PAIR + "SELECT * FROM fp"


def parse_last_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, first, second)``: the last pair of each all-int, even-length line."""
    return parse.parse_last_pair(_pairs(spark, tables_dir))


PARSE_LAST_PAIR_SQL = _LAST_PAIR + "SELECT * FROM lp"


def validate_first_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, path, offset, line)``: lines whose first two tokens are not ints."""
    return parse.validate_first_pairs(_pairs(spark, tables_dir))


VALIDATE_FIRST_PAIRS_SQL = (
    _FIRST_PAIR
    + "SELECT line_id, path, \"offset\", line FROM f "
    + "WHERE \"first\" IS NULL OR \"second\" IS NULL"
)


def validate_last_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, path, offset, line)``: lines not an even-length list of ints."""
    return parse.validate_last_pairs(_pairs(spark, tables_dir))


VALIDATE_LAST_PAIRS_SQL = (
    _LAST_PAIR + "SELECT line_id, path, \"offset\", line FROM l WHERE NOT ok"
)


def average_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(first, average)``: truncated mean of the seconds of each first value."""
    pairs = parse.parse_first_pair(_pairs(spark, tables_dir), keep=())
    return aggregate.average_by_key(pairs, "first", "second")


AVERAGE_BY_KEY_SQL = (
    _FIRST_PAIR
    + "SELECT \"first\", (sum(\"second\") // count(*))::BIGINT AS average FROM fp GROUP BY 1"
)


def secondary_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(first, second, pos)``: first pairs by first, then second, numerically."""
    pairs = parse.parse_first_pair(_pairs(spark, tables_dir), keep=())
    return ordering.secondary_sort(pairs)


SECONDARY_SORT_SQL = (
    _FIRST_PAIR
    + "SELECT \"first\", \"second\", row_number() OVER "
    + "(PARTITION BY \"first\" ORDER BY \"second\")::BIGINT AS pos FROM fp"
)


def secondary_sort_lexical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(first, second, pos)``: first pairs by first, then second as decimal text."""
    pairs = parse.parse_first_pair(_pairs(spark, tables_dir), keep=())
    return ordering.secondary_sort_lexical(pairs)


SECONDARY_SORT_LEXICAL_SQL = (
    _FIRST_PAIR
    + "SELECT \"first\", \"second\", row_number() OVER "
    + "(PARTITION BY \"first\" ORDER BY \"second\"::VARCHAR)::BIGINT AS pos FROM fp"
)


def pair_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(first, second, pos)``: runs :func:`write_pair_sort` on the pair table."""
    output = scratch_path(spark, "pair-sort")
    quarantine = scratch_path(spark, "pair-sort-quarantine")
    return write_pair_sort(spark, table_path(tables_dir, PAIRS), output, quarantine, "table")


PAIR_SORT_SQL = (
    _LAST_PAIR
    + "SELECT \"first\", \"second\", row_number() OVER "
    + "(PARTITION BY \"first\" ORDER BY \"second\"::VARCHAR)::BIGINT AS pos FROM lp"
)


def pair_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(first, pos, line)``: the pair report with a separator before each pair."""
    output = scratch_path(spark, "pair-report")
    quarantine = scratch_path(spark, "pair-report-quarantine")
    return write_pair_report(
        spark, table_path(tables_dir, PAIRS), output, quarantine, "pair", "table"
    )


PAIR_REPORT_SQL = (
    _FIRST_PAIR
    + "SELECT \"first\", row_number() OVER (PARTITION BY \"first\" "
    + "ORDER BY \"second\", kind)::BIGINT AS pos, line FROM ("
    + "SELECT DISTINCT \"first\", \"second\", 0 AS kind, repeat('-', 17) AS line FROM fp "
    + "UNION ALL SELECT \"first\", \"second\", 1, \"first\" || chr(9) || \"second\" FROM fp)"
)


def pair_report_by_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(first, pos, line)``: the pair report with a separator before each first."""
    output = scratch_path(spark, "pair-report-by-first")
    quarantine = scratch_path(spark, "pair-report-by-first-quarantine")
    return write_pair_report(
        spark, table_path(tables_dir, PAIRS), output, quarantine, "first", "table"
    )


PAIR_REPORT_BY_FIRST_SQL = (
    _FIRST_PAIR
    + "SELECT \"first\", row_number() OVER (PARTITION BY \"first\" "
    + "ORDER BY kind, \"second\")::BIGINT AS pos, line FROM ("
    + "SELECT DISTINCT \"first\", 0 AS \"second\", 0 AS kind, repeat('-', 17) AS line FROM fp "
    + "UNION ALL SELECT \"first\", \"second\", 1, \"first\" || chr(9) || \"second\" FROM fp)"
)
