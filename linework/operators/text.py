"""Token streams and inverted indexes over line records.

The index is kept in long form, one row per (word, document) with its term frequency,
which partitions by key like any aggregate; the per-word posting list is a rendering of
that table built from the already-aggregated rows, never from raw tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.functions import file_name, identifiers, tokens


def tokenize(
    df: DataFrame, line: str = "line", keep: Sequence[str] = ("line_id",)
) -> DataFrame:
    """One row ``(*keep, word)`` per token occurrence; empty and NULL lines yield none."""
    return df.select(*keep, F.explode(tokens(line)).alias("word"))


def extract_identifiers(
    df: DataFrame,
    line: str = "line",
    keep: Sequence[str] = ("line_id",),
    name: str = "identifier",
) -> DataFrame:
    """One row ``(*keep, identifier)`` per capitalised ASCII identifier occurrence.

    A line is cut at every character that is not an ASCII letter, digit or underscore;
    pieces starting with ``A``-``Z`` are identifiers. ``//类Text`` yields ``Text``;
    ``9X``, ``_Y`` and ``a_B`` yield nothing.
    """
    return df.select(*keep, F.explode(identifiers(line)).alias(name))


def with_document(df: DataFrame, path: str = "path", doc: str = "doc") -> DataFrame:
    """Add ``doc``, the last segment of ``path``: lines of same-named files share it."""
    return df.withColumn(doc, file_name(path))


def term_frequency(
    df: DataFrame,
    doc: str = "doc",
    line: str = "line",
    terms: Column | None = None,
    word: str = "word",
) -> DataFrame:
    """``(word, doc, tf)``: occurrences of each token in each document.

    ``terms`` is the array of terms of a line (white-space tokens by default). The
    count is a partial aggregate on each task before the shuffle.
    """
    terms = tokens(line) if terms is None else terms
    occurrences = df.select(F.col(doc).alias("doc"), F.explode(terms).alias(word))
    return occurrences.groupBy(word, "doc").agg(F.count(F.lit(1)).alias("tf"))


def posting_lists(tf: DataFrame, word: str = "word") -> DataFrame:
    """``(word, postings)``: each word's ``(doc, tf)`` entries in ascending doc order."""
    entries = F.collect_list(F.struct("doc", "tf"))
    return tf.groupBy(word).agg(F.sort_array(entries).alias("postings"))


def render_postings(postings: Column | str) -> Column:
    """A posting list as text: ``doc:tf;`` per entry, each entry ended by ``;``."""
    p = F.col(postings) if isinstance(postings, str) else postings

    def entry(e: Column) -> Column:
        return F.concat(e["doc"], F.lit(":"), e["tf"].cast("string"), F.lit(";"))

    return F.array_join(F.transform(p, entry), "")


def postings_text(tf: DataFrame, word: str = "word") -> DataFrame:
    """``(word, postings)``: each word's posting list rendered as ``doc:tf;`` entries in
    ascending doc order, straight from the long form.

    Each entry's text is built before the lists are collected, and the entries are
    sorted as ``(doc, text)`` pairs, so the whole rendering stays in generated code.
    """
    entry = F.concat(F.col("doc"), F.lit(":"), F.col("tf").cast("string"), F.lit(";"))
    pairs = F.collect_list(F.struct(F.col("doc"), entry.alias("entry")))
    lists = tf.groupBy(word).agg(F.sort_array(pairs).alias("_p"))
    return lists.select(word, F.array_join(F.col("_p.entry"), "").alias("postings"))


def document_frequency(tf: DataFrame, word: str = "word") -> DataFrame:
    """``(word, df)``: the number of documents in which each word occurs."""
    return tf.groupBy(word).agg(F.count(F.lit(1)).alias("df"))
