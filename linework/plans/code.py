"""Jobs over source code: identifier occurrences, identifier counts stored as cells,
and an inverted index of identifiers per source file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linework.functions import file_name, identifiers
from linework.operators import aggregate
from linework.operators import text as textops
from linework.plans.common import SQL_DOC, SQL_IDENTIFIERS, line_table, now_millis
from linework.session import scratch_path
from linework.sources import load_lines, read_cell_table, replace_table, snapshot, to_cells
from linework.sources.lines import table_path

CODE = "code_lines"

# Family and qualifier of the count cells (the qualifier's spelling is part of the
# stored table's format).
COUNT_FAMILY = "result"
COUNT_QUALIFIER = "connt"


def count_identifiers(lines: DataFrame, line: str = "line") -> DataFrame:
    """``(identifier, n)``: occurrences of each capitalised identifier."""
    found = textops.extract_identifiers(lines, line, keep=())
    return aggregate.count_by_key(found, "identifier")


def identifier_cells(counts: DataFrame, ts: int) -> DataFrame:
    """Count rows as cells ``(identifier, result, connt, n)`` at version ``ts``."""
    return to_cells(counts, "identifier", COUNT_FAMILY, {COUNT_QUALIFIER: "n"}, ts)


def write_identifier_count(
    spark: SparkSession, source: str, table: str, fmt: str = "auto"
) -> None:
    """Count the identifiers of ``source`` (a line table or a directory of source
    files) and replace the cell table ``table`` with one count cell per identifier."""
    counts = count_identifiers(load_lines(spark, source, fmt))
    replace_table(identifier_cells(counts, now_millis()), table, inputs=[source])


def extract_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, identifier)``: one row per identifier occurrence."""
    return textops.extract_identifiers(line_table(spark, tables_dir, CODE))


EXTRACT_IDENTIFIERS_SQL = (
    f"SELECT line_id, unnest({SQL_IDENTIFIERS}) AS identifier FROM code_lines"
)


def identifier_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(row_key, family, qualifier, value)``: runs :func:`write_identifier_count` into
    a fresh cell table and reads its current cells back."""
    table = scratch_path(spark, "identifier-count")
    write_identifier_count(spark, table_path(tables_dir, CODE), table, fmt="table")
    return snapshot(read_cell_table(spark, table)).select(
        "row_key", "family", "qualifier", "value"
    )


IDENTIFIER_COUNT_SQL = (
    f"SELECT identifier AS row_key, 'result' AS family, 'connt' AS qualifier, "
    f"count(*)::VARCHAR AS value FROM "
    f"(SELECT unnest({SQL_IDENTIFIERS}) AS identifier FROM code_lines) GROUP BY identifier"
)


def identifier_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(identifier, postings)``: for each identifier, ``file:tf;`` per source file
    that contains it, in ascending byte order of file name."""
    lines = line_table(spark, tables_dir, CODE).select(
        file_name("path").alias("doc"), "line"
    )
    tf = textops.term_frequency(lines, terms=identifiers("line"), word="identifier")
    return textops.postings_text(tf, word="identifier")


IDENTIFIER_INDEX_SQL = (
    f"SELECT identifier, string_agg(doc || ':' || tf || ';', '' ORDER BY doc) AS postings "
    f"FROM (SELECT identifier, doc, count(*) AS tf FROM "
    f"(SELECT {SQL_DOC} AS doc, unnest({SQL_IDENTIFIERS}) AS identifier FROM code_lines) "
    f"GROUP BY identifier, doc) GROUP BY identifier"
)
