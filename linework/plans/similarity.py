"""The documents most like each document, by the weights of their words.

A naive join pairs all documents that share any word. Here each document first finds a few good
partners through rare words. Their similarity is a floor: common words that together cannot lift
a partner above it are left out of the search and only added to the partners found.

Long documents share so many words that even this join outgrows its input by far. They are compared
in blocks instead, each pair of blocks by one product of matrices that keeps only the best partners.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.operators import text as textops
from linework.plans.common import line_table
from linework.plans.corpus import CORPUS, TERM_FREQUENCY_SQL, documents_of
from linework.plans.search import BEST, best_rows, stored_index
from linework.session import checkpoint_root

# Words of at most this many documents give each document its first partners.
RARE = 50
# Similarities are rounded to 6 decimals; a floor is lowered by this much to keep ties.
MARGIN = 2e-6
# Documents are joined by their words while a word of a document is shared by this many on average.
SHARED = 64
# About how many documents, and words of documents, a block holds.
BLOCK_DOCUMENTS = 2048
BLOCK_WORDS = 4_000_000


def word_weights(index: DataFrame) -> DataFrame:
    """``(doc, word, df, weight)`` with the squares of a document's weights adding up to 1.

    A word weighs its count times the logarithm of the inverse share of documents that hold it.
    Words of every document weigh nothing and are left out. Computed once and stored.
    """
    documents = index.select("doc").distinct().count()
    raw = F.col("tf") * F.log(F.lit(float(documents)) / F.col("df"))
    weighted = index.join(textops.document_frequency(index), "word").where(F.col("df") < documents)
    weighted = weighted.select("doc", "word", "df", raw.alias("raw"))
    lengths = weighted.groupBy("doc").agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("length"))
    checkpoint_root(index.sparkSession)
    return weighted.join(lengths, "doc").select("doc", "word", "df", (F.col("raw") / F.col("length")).alias("weight")).checkpoint()


def _shared(words: DataFrame, weights: DataFrame) -> DataFrame:
    """``(doc, other, part)``: what the given words of each document add to its similarities."""
    others = weights.select("word", F.col("doc").alias("other"), F.col("weight").alias("other_weight"))
    pairs = words.join(others, "word").where("doc != other")
    return pairs.groupBy("doc", "other").agg(F.sum(F.col("weight") * F.col("other_weight")).alias("part"))


def _reach(weights: DataFrame, count: int) -> DataFrame:
    """``(doc, floor, reach, rest)``: how common a word may be to take part in a document's search.

    ``count`` partners reach ``floor`` through rare words alone. Words of more than ``reach``
    documents have a joint length ``rest`` below it, the most that they can add for any partner.
    """
    rare = weights.where(F.col("df") <= RARE)
    partners = best_rows(_shared(rare, rare), "doc", [F.desc("part")], count)
    floors = partners.where(F.col("rank") == count).select("doc", (F.col("part") - MARGIN).alias("floor"))
    squares = weights.groupBy("doc", "df").agg(F.sum(F.col("weight") * F.col("weight")).alias("square"))
    commoner = Window.partitionBy("doc").orderBy(F.desc("df")).rowsBetween(Window.unboundedPreceding, 0)
    tails = squares.select("doc", "df", F.sqrt(F.sum("square").over(commoner)).alias("tail")).join(floors, "doc", "left")
    floor = F.coalesce("floor", F.lit(0.0))
    left_out = F.col("tail") < floor
    return tails.groupBy("doc", floor.alias("floor")).agg(
        F.max(F.when(~left_out, F.col("df"))).alias("reach"),
        F.coalesce(F.max(F.when(left_out, F.col("tail"))), F.lit(0.0)).alias("rest"),
    )


def _blocks(index: DataFrame, spread: DataFrame, documents: int, entries: int) -> DataFrame:
    """``(block, docs, words, starts, rows, weights)``: the word weights of each block of documents.

    ``words`` are a block's words as ascending numbers; from its place in ``starts`` on, ``rows`` and
    ``weights`` hold the documents (places in ``docs``) of a word and its weights there. Words of a
    single document only count for the length of its weights. Computed once and stored.
    """
    count = max(-(-documents // BLOCK_DOCUMENTS), -(-entries // BLOCK_WORDS))
    raw = F.col("tf") * F.log(F.lit(float(documents)) / F.col("df"))
    weighted = index.join(spread.where(F.col("df") < documents), "word").select("doc", "df", "number", raw.alias("raw"))
    shared = F.when(F.col("df") > 1, F.struct("number", "raw"))
    per_doc = weighted.groupBy("doc").agg(F.collect_list(shared).alias("shared"), F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("length"))
    dealt = per_doc.select(
        F.pmod(F.xxhash64("doc"), F.lit(count)).alias("block"),
        "doc",
        "length",
        F.col("shared.number").alias("numbers"),
        F.col("shared.raw").alias("raws"),
    )

    # Defined here so that it is shipped to the Python workers by value.
    def pack(docs: pd.DataFrame) -> pd.DataFrame:
        sizes = docs["numbers"].str.len().to_numpy()
        numbers = np.concatenate(docs["numbers"].to_list()).astype(np.int64)
        weights = np.concatenate(docs["raws"].to_list()).astype(np.float64) / np.repeat(docs["length"].to_numpy(), sizes)
        order = np.argsort(numbers, kind="stable")
        words, starts = np.unique(numbers[order], return_index=True)
        rows = np.repeat(np.arange(len(docs), dtype=np.int32), sizes)[order]
        arrays = [x.tobytes() for x in (words, starts.astype(np.int64), rows, weights[order])]
        return pd.DataFrame([[docs["block"].iloc[0], docs["doc"].to_list(), *arrays]])

    schema = "block BIGINT, docs ARRAY<STRING>, words BINARY, starts BINARY, rows BINARY, weights BINARY"
    return dealt.groupBy("block").applyInPandas(pack, schema).checkpoint()


def _compare_blocks(blocks: DataFrame, count: int) -> DataFrame:
    """``(doc, other, similarity)``: of each pair of blocks, the ``count`` best partners of each document."""
    others = blocks.select(*[F.col(c).alias(f"other_{c}") for c in blocks.columns])
    # Every task reads two stored blocks; nothing is shuffled.
    pairs = blocks.hint("shuffle_replicate_nl").join(others, F.col("block") <= F.col("other_block"))

    def unpack(row, prefix: str) -> tuple:
        docs = np.array(getattr(row, f"{prefix}docs"), dtype=object)
        kinds = {"words": np.int64, "starts": np.int64, "rows": np.int32, "weights": np.float64}
        words, starts, rows, weights = (np.frombuffer(getattr(row, prefix + c), kind) for c, kind in kinds.items())
        return docs, words, np.append(starts, len(rows)), rows, weights

    def products(left: tuple, right: tuple) -> np.ndarray:
        (docs, words, starts, rows, weights), (docs2, words2, starts2, rows2, weights2) = left, right
        total = np.zeros((len(docs), len(docs2)))
        _, at, at2 = np.intersect1d(words, words2, assume_unique=True, return_indices=True)
        spans = np.stack([starts[at], starts[at + 1], starts2[at2], starts2[at2 + 1]], axis=1)
        # Common words are multiplied as full matrices, the others only where they occur.
        common = (spans[:, 1] - spans[:, 0]) * (spans[:, 3] - spans[:, 2]) * 400 > total.size
        for a, b, c, d in spans[~common].tolist():
            total[rows[a:b, None], rows2[c:d]] += weights[a:b, None] * weights2[c:d]
        full = spans[common].tolist()
        for first in range(0, len(full), 256):
            part = full[first : first + 256]
            x, y = np.zeros((len(part), len(docs))), np.zeros((len(part), len(docs2)))
            for i, (a, b, c, d) in enumerate(part):
                x[i, rows[a:b]] = weights[a:b]
                y[i, rows2[c:d]] = weights2[c:d]
            total += x.T @ y
        return total

    def best(total: np.ndarray, docs: np.ndarray, others: np.ndarray) -> Iterator[pd.DataFrame]:
        by_name = np.argsort(others)
        for first in range(0, len(docs), 256):
            # One number orders partners by rounded similarity, then by name.
            millionths = np.floor(total[first : first + 256, by_name] * 1e6 + 0.5).astype(np.int64)
            keys = millionths * len(others) + np.arange(len(others))[::-1]
            kept = min(count, len(others))
            keys = np.partition(keys, len(others) - kept, axis=1)[:, len(others) - kept :]
            row, place = np.nonzero(keys >= len(others))
            millionths, back = np.divmod(keys[row, place], len(others))
            partners = others[by_name[len(others) - 1 - back]]
            yield pd.DataFrame({"doc": docs[first + row], "other": partners, "similarity": millionths / 1e6})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                left, right = unpack(row, ""), unpack(row, "other_")
                total = products(left, right)
                if row.block == row.other_block:
                    np.fill_diagonal(total, 0.0)
                else:
                    yield from best(total.T, right[0], left[0])
                yield from best(total, left[0], right[0])

    return pairs.mapInPandas(compare, "doc STRING, other STRING, similarity DOUBLE")


def _join_words(index: DataFrame, count: int) -> DataFrame:
    """``(doc, other, similarity)``, the ``count`` best partners of each document among them."""
    weights = word_weights(index)
    checkpoint_root(index.sparkSession)
    reach = _reach(weights, count).checkpoint()
    reached = weights.join(reach, "doc")
    found = _shared(reached.where("df <= reach"), weights).join(reach, "doc").where("part + rest >= floor")
    found = found.select("doc", "other", "part").checkpoint()
    others = weights.select("word", F.col("doc").alias("other"), F.col("weight").alias("other_weight"))
    common = (
        found.select("doc", "other")
        .join(reached.where("df > reach").select("doc", "word", "weight"), "doc")
        .join(others, ["other", "word"])
        .select("doc", "other", (F.col("weight") * F.col("other_weight")).alias("part"))
    )
    return found.unionByName(common).groupBy("doc", "other").agg(F.round(F.sum("part"), 6).alias("similarity"))


def most_similar(index: DataFrame, count: int = BEST) -> DataFrame:
    """``(doc, rank, other, similarity)``: the ``count`` documents most like each document.

    ``similarity`` is the cosine of the documents' word weights, rounded to 6 decimals; ties rank by
    name. Documents that share no word with a weight are not similar. No partner is missed: words are
    only left out of the search where they cannot change its result.
    """
    checkpoint_root(index.sparkSession)
    spread = textops.document_frequency(index).withColumn("number", F.monotonically_increasing_id()).checkpoint()
    entries, shared = spread.agg(F.sum("df"), F.sum(F.col("df").cast("double") * F.col("df"))).first()
    if (shared or 0) <= SHARED * (entries or 0):
        found = _join_words(index, count)
    else:
        documents = index.select("doc").distinct().count()
        found = _compare_blocks(_blocks(index, spread, documents, entries), count)
    ranked = best_rows(found.where("similarity > 0"), "doc", [F.desc("similarity"), "other"], count)
    return ranked.select("doc", "rank", "other", "similarity")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten corpus documents most like each corpus document."""
    return most_similar(stored_index(documents_of(line_table(spark, tables_dir, CORPUS))))


SIMILAR_DOCUMENTS_SQL = f"""
WITH tf AS ({TERM_FREQUENCY_SQL}),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
weights AS (
    SELECT doc, word, tf * ln((SELECT count(DISTINCT doc) FROM tf)::DOUBLE / df) AS weight FROM tf JOIN df USING (word)
),
lengths AS (SELECT doc, sqrt(sum(weight * weight)) AS length FROM weights GROUP BY doc),
pairs AS (
    SELECT a.doc, b.doc AS other, sum(a.weight * b.weight) AS product
    FROM weights a JOIN weights b ON a.word = b.word AND a.doc <> b.doc GROUP BY ALL
),
scored AS (
    SELECT p.doc, other, round(product / (a.length * b.length), 6) AS similarity
    FROM pairs p JOIN lengths a ON a.doc = p.doc JOIN lengths b ON b.doc = other WHERE product > 0
)
SELECT doc, row_number() OVER (PARTITION BY doc ORDER BY similarity DESC, other)::BIGINT AS rank, other, similarity
FROM scored WHERE similarity > 0 QUALIFY rank <= 10
"""
