"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A batch is reduced to one row
for each digest, joined to the index by an anti-join that reads the index in place, and
what is new is appended. Texts are equal when they are identical without their white space
(space, tab, LF, VT, FF, CR).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm.tables import broadcast_if_small, read_table, save, whole_row
from linework.session import child_names, scratch_path

WHITE_SPACE = r"[\x20\x09-\x0D]+"
INDEX_COLUMNS = "digest BINARY, keep_id BIGINT"


# Digests that one bucket of a new index is made for, and the fewest buckets.
BUCKET_ROWS, LEAST_BUCKETS = 2_000_000, 64


@dataclass(frozen=True)
class DigestIndex:
    """A digest index: the name its table has in this session, its folder, its buckets."""

    table: str
    location: str
    buckets: int


def open_index(spark: SparkSession, location: str, rows: int = 0) -> DigestIndex:
    """The digest index at ``location``, empty if nothing is there yet.

    A new index gets enough buckets for ``rows`` texts; their number is kept in the name of the
    folder that holds the entries.
    """
    made = [n for n in child_names(spark, location) if n.startswith("buckets-")]
    buckets = int(made[0].removeprefix("buckets-")) if made else max(LEAST_BUCKETS, -(-rows // BUCKET_ROWS))
    table = f"digest_index_{uuid.uuid4().hex}"
    quoted = f"{location}/buckets-{buckets}".replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {table} ({INDEX_COLUMNS}) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{quoted}'"
    )
    return DigestIndex(table, location, buckets)


def text_digest(text: str = "text") -> Column:
    """SHA-256 of a text without its white space, as 32 bytes; a null text is empty."""
    bare = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, "")
    return F.unhex(F.sha2(bare, 256))


def _preference(text: str, doc_id: str) -> Column:
    """Orders equal texts: most code points first, then the smallest id, null ids last."""
    length = F.length(F.coalesce(F.col(text), F.lit("")))
    return F.struct((-length).alias("shortness"), F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"))


def _append(index: DigestIndex, new: DataFrame) -> None:
    """Add ``(digest, keep_id)`` rows, one file for each bucket."""
    new.select("digest", "keep_id").repartition(index.buckets, "digest").write.insertInto(index.table)


def _unseen(index: DigestIndex, found: DataFrame) -> DataFrame:
    """Rows of ``found`` whose digest is not in the index."""
    known = found.sparkSession.table(index.table).select("digest").hint("merge")
    return found.join(known, "digest", "left_anti")


def assign_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """For each row of ``docs``, the document that stands for its text; adds what is new to
    the index.

    Returns ``(doc_id, keep_id, group_size, kept, text_sha256)``. A text that the index
    already has keeps its earlier document, so all its new rows are copies. ``group_size``
    counts the rows of this batch. Null texts count as empty; rows that repeat a ``doc_id``
    and its text share one decision; a null ``doc_id`` stands for its text only if no other
    row has it, and such a row has a null ``keep_id``.
    """
    marked = save(
        docs.select("doc_id", text_digest().alias("digest"), _preference("text", "doc_id").alias("preference")),
        "digests",
    )
    found = save(
        marked.groupBy("digest")
        .agg(F.min("preference").alias("best"), F.count("*").alias("group_size"))
        .select("digest", F.col("best.id").alias("keep_id"), "group_size"),
        "digest-groups",
    )
    _append(index, _unseen(index, found))
    entries = docs.sparkSession.table(index.table)
    # The groups carry the index's decision back to the rows through a join of two
    # shuffled sides, which Spark can split where one text has very many copies.
    decided = save(found.drop("keep_id").join(entries.hint("merge"), "digest"), "digest-decisions")
    return marked.join(decided, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` with new texts, one for each text, with all their columns.

    What stays is decided on digests. The copies, named by id and a hash of their text, are then taken out of the
    rows: without a shuffle of the texts unless there are very many copies. Null texts count as empty, so one of them stays.
    """
    # Null ids would match nothing in a join.
    name = [F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), F.xxhash64("text").alias("text_hash")]
    preference = F.struct(_preference("text", "doc_id").alias("by"), F.xxhash64("text")).alias("preference")
    marked = save(docs.select(*name, text_digest().alias("digest"), preference), "digests")
    best = marked.groupBy("digest").agg(F.min("preference").alias("best"))
    new = save(_unseen(index, best), "new-digests")
    _append(index, new.select("digest", F.col("best.by.id").alias("keep_id")))
    decided = marked.join(new, "digest", "left").groupBy("id", "text_hash")
    decided = decided.agg(F.first(F.col("preference").eqNullSafe(F.col("best"))).alias("stays"), F.count("*").alias("n"))
    decided = save(decided.where("NOT stays OR n > 1"), "copies")

    rows = docs.select(*name, whole_row(docs))
    kept = rows.join(broadcast_if_small(decided), ["id", "text_hash"], "left_anti").select("row.*")
    repeated = save(decided.where("stays").select("id", "text_hash"), "repeated-rows")
    if repeated.isEmpty():
        return kept
    once = rows.join(broadcast_if_small(repeated), ["id", "text_hash"]).groupBy("id", "text_hash").agg(F.first("row").alias("row"))
    return kept.unionByName(once.select("row.*"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`assign_copies` of the documents table, starting from an empty index."""
    docs = read_table(spark, tables_dir, "documents")
    return assign_copies(docs, open_index(spark, scratch_path(spark, "digest-index"), docs.count()))


EXACT_COPIES_SQL = r"""
WITH d AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER w AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept,
       text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256 ORDER BY n DESC, doc_id)
"""
