"""Token counts of a corpus from an exact histogram of document lengths.

Documents are encoded and counted by length; running sums from the longest length down then
answer totals, quantiles and truncated totals for every context limit at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.llm.encoding import Encoder, ranks_path
from linework.llm.tables import read_table, save, slices

# Lengths summed together before the sums of these blocks are added up.
BLOCK = 4096


def token_lengths(docs: DataFrame, ranks: str) -> DataFrame:
    """``(n_tokens)`` for every row of ``docs``; null and empty texts have no tokens."""
    encoder = Encoder(ranks)

    def lengths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            yield pd.DataFrame({"n_tokens": [len(encoder.encode(t)) for t in batch["text"]]}, dtype="int64")

    return docs.select("text").mapInPandas(lengths, "n_tokens BIGINT")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row for each length that occurs, with sums over all lengths from there on.

    ``documents`` and ``tokens`` are those of this length; ``documents_from`` and
    ``tokens_from`` those of this length or more; ``truncated_tokens`` is the corpus total if
    every document is cut to this length; ``share_up_to`` the share of documents that fit in
    it. An empty table gives no rows.
    """
    # Stored, since both the lengths and their blocks are summed: texts are encoded once.
    counts = save(lengths.groupBy("n_tokens").agg(F.count("*").alias("documents")), "length-counts")
    counts = counts.withColumn("tokens", F.col("n_tokens") * F.col("documents")).withColumn(
        "block", F.floor(F.col("n_tokens") / BLOCK)
    )
    sums = counts.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sums = sums.select(
        "block",
        F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_documents"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("d").over(everything).alias("all_documents"),
        F.sum("t").over(everything).alias("all_tokens"),
    )
    within = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    return (
        counts.join(sums, "block")
        .withColumn("documents_from", F.col("later_documents") + F.sum("documents").over(within))
        .withColumn("tokens_from", F.col("later_tokens") + F.sum("tokens").over(within))
        .select(
            "n_tokens",
            "documents",
            "tokens",
            "documents_from",
            "tokens_from",
            (F.col("all_tokens") - F.col("tokens_from") + F.col("n_tokens") * F.col("documents_from")).alias("truncated_tokens"),
            (1 - (F.col("documents_from") - F.col("documents")) / F.col("all_documents")).alias("share_up_to"),
        )
    )


def at_limits(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """``(context, truncated_tokens, longer_documents)`` for any context limits.

    A limit between two lengths follows from the next length above it.
    """
    asked = histogram.sparkSession.createDataFrame([(int(x),) for x in limits], "context BIGINT")
    total = histogram.agg(F.sum("tokens").alias("all_tokens"))
    above = histogram.select(F.explode(F.array(*[F.when(F.col("n_tokens") > x, F.struct(F.lit(int(x)).cast("long").alias("context"), F.col("n_tokens").alias("next"), "documents_from", "tokens_from")) for x in limits])).alias("a")).where("a IS NOT NULL")
    first = above.groupBy("a.context").agg(F.min_by("a", "a.next").alias("a")).select("context", "a.documents_from", "a.tokens_from")
    longer = F.coalesce(F.col("documents_from"), F.lit(0))
    return asked.join(first, "context", "left").crossJoin(F.broadcast(total)).select(
        "context",
        (F.coalesce("all_tokens", F.lit(0)) - F.coalesce("tokens_from", F.lit(0)) + F.col("context") * longer).alias("truncated_tokens"),
        longer.alias("longer_documents"),
    )


def quantile(histogram: DataFrame, share: float) -> DataFrame:
    """``(n_tokens)``: the smallest length that at least ``share`` of the documents fit in."""
    return histogram.where(F.col("share_up_to") >= share - 1e-12).agg(F.min("n_tokens").alias("n_tokens"))


def document_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The length histogram of the documents table in tokens of the 50k byte-level BPE."""
    return length_histogram(token_lengths(read_table(spark, tables_dir, "documents"), ranks_path()))
