"""Jobs over lines of ``name score`` pairs: parsing, quarantine of malformed lines,
per-name truncated means, per-name score lists and the global rank of every score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators import aggregate, ordering, parse
from linework.plans.common import (
    SQL_TOKENS,
    line_table,
    read_text,
    split_key_value,
    sql_strict_int,
    write_quarantine,
)
from linework.session import scratch_path
from linework.sources import load_lines, write_sorted_lines
from linework.sources.lines import table_path

SCORES = "score_lines"


def write_score_average(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    fmt: str = "auto",
    on_error: str = "drop",
) -> None:
    """Write ``name<TAB>average`` lines in ascending byte order of name, replacing any
    earlier output, and the malformed lines of ``source`` to ``quarantine``."""
    lines = load_lines(spark, source, fmt)
    write_quarantine(parse.validate_score_lines(lines), quarantine, [source])
    pairs = parse.parse_scores(lines, keep=(), on_error=on_error)
    averages = aggregate.average_by_key(pairs, "name", "score")
    write_sorted_lines(
        averages,
        output,
        F.concat_ws("\t", "name", F.col("average").cast("string")),
        ["name"],
        mode="overwrite",
        inputs=[source, quarantine],
    )


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_table(spark, tables_dir, SCORES)


def parse_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, name, score)``: one row per pair of each well-formed score line."""
    return parse.parse_scores(_scores(spark, tables_dir))


_SCORE_CLASSES = (
    f"WITH t AS (SELECT line_id, path, \"offset\", line, {SQL_TOKENS} AS tok "
    f"FROM score_lines WHERE line IS NOT NULL), "
    f"c AS (SELECT *, len(tok) % 2 = 0 AND len(list_filter(tok, lambda x, i: "
    f"i % 2 = 0 AND {sql_strict_int('x')} IS NULL)) = 0 AS ok FROM t), "
    f"k AS (SELECT line_id, tok, unnest(generate_series(1, len(tok) // 2)) AS k "
    f"FROM c WHERE ok AND len(tok) > 0), "
    f"pairs AS (SELECT line_id, tok[2 * k - 1] AS name, "
    f"TRY_CAST(tok[2 * k] AS INTEGER) AS score FROM k) "
)

PARSE_SCORES_SQL = _SCORE_CLASSES + "SELECT line_id, name, score FROM pairs"


def validate_score_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, path, offset, line)``: every malformed score line."""
    return parse.validate_score_lines(_scores(spark, tables_dir))


VALIDATE_SCORE_LINES_SQL = (
    _SCORE_CLASSES + "SELECT line_id, path, \"offset\", line FROM c WHERE NOT ok"
)


def score_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(name, average)``: runs :func:`write_score_average` on the score table into a
    fresh location and reads the written averages back."""
    output = scratch_path(spark, "score-average")
    quarantine = scratch_path(spark, "score-average-quarantine")
    write_score_average(spark, table_path(tables_dir, SCORES), output, quarantine, "table")
    name, average = split_key_value()
    return read_text(spark, output).select(
        name.alias("name"), average.cast("bigint").alias("average")
    )


SCORE_AVERAGE_SQL = (
    _SCORE_CLASSES
    + "SELECT name, (sum(score) // count(*))::BIGINT AS average FROM pairs GROUP BY name"
)


def score_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(name, scores)``: every score of each name, ascending, duplicates kept."""
    pairs = parse.parse_scores(_scores(spark, tables_dir), keep=())
    return aggregate.sorted_values_by_key(pairs, "name", "score", name="scores")


SCORE_SHEET_SQL = (
    _SCORE_CLASSES + "SELECT name, list(score ORDER BY score) AS scores FROM pairs GROUP BY name"
)


def rank_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(value, rank)``: every valid score ranked 1..N ascending, ties consecutive."""
    pairs = parse.parse_scores(_scores(spark, tables_dir), keep=())
    return ordering.rank_values(pairs.select(F.col("score").alias("value")))


RANK_VALUES_SQL = (
    _SCORE_CLASSES
    + "SELECT score AS value, row_number() OVER (ORDER BY score)::BIGINT AS rank FROM pairs"
)
