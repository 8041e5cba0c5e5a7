"""Jobs over a prose corpus: word counts, distinct lines, term and document frequencies,
the frequency-weighted inverted index, sorted output and vocabulary sketches.

Each ``(spark, tables_dir)`` function reads ``corpus_lines`` from a folder of Parquet
tables and returns its result; the ``write_*`` functions are the re-usable jobs, which
take their input and output locations as parameters. Input is either a line table or a
directory of text files, in which case the file name is the document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions import file_name
from linework.operators import aggregate, approx
from linework.operators import text as textops
from linework.plans.common import (
    SQL_DOC,
    SQL_TOKENS,
    line_table,
    read_text,
    split_key_value,
)
from linework.session import output_partitions, scratch_path
from linework.sources import (
    load_lines,
    read_numbered_text,
    write_kv_text as write_kv_text_file,
    write_sorted_lines,
)
from linework.sources.lines import table_path

CORPUS = "corpus_lines"

# Share of all tokens at which a word is reported as frequent.
FREQUENT_SHARE = 0.001


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_table(spark, tables_dir, CORPUS)


def count_words(lines: DataFrame, line: str = "line") -> DataFrame:
    """``(word, n)``: occurrences of each token over all lines."""
    return aggregate.count_by_key(textops.tokenize(lines, line, keep=()), "word")


def documents_of(lines: DataFrame) -> DataFrame:
    """``(doc, line)`` of line records whose ``path`` names their file."""
    return lines.select(file_name("path").alias("doc"), "line")


# -- jobs ------------------------------------------------------------------------------


def write_word_count(
    spark: SparkSession, source: str, output: str, fmt: str = "auto"
) -> None:
    """Count the tokens of ``source`` and write ``word<TAB>n`` lines in ascending byte
    order of word. Fails, writing nothing, if ``output`` exists."""
    counts = count_words(load_lines(spark, source, fmt))
    write_sorted_lines(
        counts,
        output,
        F.concat_ws("\t", "word", F.col("n").cast("string")),
        ["word"],
        mode="error",
        inputs=[source],
    )


def write_inverted_index(
    spark: SparkSession, source: str, output: str, fmt: str = "auto"
) -> None:
    """Write the frequency-weighted inverted index of ``source`` as
    ``word<TAB>doc:tf;doc:tf;`` lines in ascending byte order of word, replacing any
    earlier output."""
    write_sorted_lines(
        inverted_index_of(load_lines(spark, source, fmt)),
        output,
        F.concat_ws("\t", "word", "postings"),
        ["word"],
        mode="overwrite",
        inputs=[source],
        arranged=True,
    )


def inverted_index_of(lines: DataFrame) -> DataFrame:
    """``(word, postings)`` with postings rendered as ``doc:tf;`` entries, range-partitioned by word.

    The short rows of the term frequencies are dealt into word ranges, which serve both to collect
    a word's documents and to write the index in order: the long posting texts stay where they are built.
    """
    terms = textops.term_frequency(documents_of(lines))
    return textops.postings_text(terms.repartitionByRange(output_partitions(terms.sparkSession), "word"))


# -- queries over a folder of tables ---------------------------------------------------


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, word)``: one row per token occurrence of the corpus."""
    return textops.tokenize(_corpus(spark, tables_dir))


TOKENIZE_SQL = f"SELECT line_id, unnest({SQL_TOKENS}) AS word FROM corpus_lines"


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, n)``: runs :func:`write_word_count` on the corpus table into a fresh
    location and reads the written counts back."""
    output = scratch_path(spark, "word-count")
    write_word_count(spark, table_path(tables_dir, CORPUS), output, fmt="table")
    word, n = split_key_value()
    return read_text(spark, output).select(
        word.alias("word"), n.cast("bigint").alias("n")
    )


WORD_COUNT_SQL = (
    f"SELECT word, count(*)::BIGINT AS n FROM "
    f"(SELECT unnest({SQL_TOKENS}) AS word FROM corpus_lines) GROUP BY word"
)


def distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line)``: each distinct non-NULL corpus line once."""
    return aggregate.distinct_lines(_corpus(spark, tables_dir))


DISTINCT_LINES_SQL = "SELECT DISTINCT line FROM corpus_lines WHERE line IS NOT NULL"


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, doc, tf)``: occurrences of each word in each document."""
    return textops.term_frequency(documents_of(_corpus(spark, tables_dir)))


TERM_FREQUENCY_SQL = (
    f"SELECT word, doc, count(*)::BIGINT AS tf FROM "
    f"(SELECT {SQL_DOC} AS doc, unnest({SQL_TOKENS}) AS word FROM corpus_lines) "
    f"GROUP BY word, doc"
)


def posting_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, postings)``: each word's ``(doc, tf)`` list in ascending doc order."""
    return textops.posting_lists(term_frequency(spark, tables_dir))


POSTING_LISTS_SQL = (
    f"SELECT word, list({{'doc': doc, 'tf': tf}} ORDER BY doc) AS postings FROM "
    f"({TERM_FREQUENCY_SQL}) GROUP BY word"
)


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, df)``: the number of corpus documents containing each word."""
    return textops.document_frequency(term_frequency(spark, tables_dir))


DOCUMENT_FREQUENCY_SQL = (
    f"SELECT word, count(*)::BIGINT AS df FROM ({TERM_FREQUENCY_SQL}) GROUP BY word"
)


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, postings)``: runs :func:`write_inverted_index` on the corpus table and
    reads the written index back."""
    output = scratch_path(spark, "inverted-index")
    write_inverted_index(spark, table_path(tables_dir, CORPUS), output, fmt="table")
    word, postings = split_key_value()
    return read_text(spark, output).select(word.alias("word"), postings.alias("postings"))


INVERTED_INDEX_SQL = (
    f"SELECT word, string_agg(doc || ':' || tf || ';', '' ORDER BY doc) AS postings "
    f"FROM ({TERM_FREQUENCY_SQL}) GROUP BY word"
)


def sort_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line, pos)``: the distinct corpus lines written in ascending byte order, with
    each line's position in the written output."""
    output = scratch_path(spark, "sorted-lines")
    distinct = aggregate.distinct_lines(_corpus(spark, tables_dir))
    write_sorted_lines(distinct, output, "line", ["line"], mode="error")
    return read_numbered_text(spark, output).select(F.col("text").alias("line"), "pos")


SORT_BY_KEY_SQL = (
    "SELECT line, row_number() OVER (ORDER BY line)::BIGINT AS pos FROM "
    "(SELECT DISTINCT line FROM corpus_lines WHERE line IS NOT NULL)"
)


def sorted_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(pos, word, n)``: word counts written as several sorted part files, read back
    in file-name order with each line's position."""
    output = scratch_path(spark, "sorted-word-count")
    counts = count_words(_corpus(spark, tables_dir))
    line = F.concat_ws("\t", "word", F.col("n").cast("string"))
    write_sorted_lines(counts, output, line, ["word"], mode="error")
    word, n = split_key_value("text")
    return read_numbered_text(spark, output).select(
        "pos", word.alias("word"), n.cast("bigint").alias("n")
    )


SORTED_WORD_COUNT_SQL = (
    f"SELECT row_number() OVER (ORDER BY word)::BIGINT AS pos, word, n FROM "
    f"({WORD_COUNT_SQL})"
)


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(approx_distinct)``: estimated number of distinct corpus tokens."""
    words = textops.tokenize(_corpus(spark, tables_dir), keep=())
    return approx.approx_distinct(words, "word")


def approx_frequent_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, share)``: words making up at least 0.1% of all tokens."""
    counts = count_words(_corpus(spark, tables_dir))
    return approx.frequent_items(
        counts, "word", "n", FREQUENT_SHARE
    )


def write_kv_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(text)``: the corpus written as ``path<TAB>line`` text to a new location, read
    back line by line."""
    output = scratch_path(spark, "kv-text")
    write_kv_text_file(_corpus(spark, tables_dir), output, "path", "line", mode="error")
    return read_text(spark, output).select(F.col("value").alias("text"))


WRITE_KV_TEXT_SQL = "SELECT concat_ws(chr(9), path, line) AS text FROM corpus_lines"
