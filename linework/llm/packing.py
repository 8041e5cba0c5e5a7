"""Packing documents into fixed-length sequences in the order of a space-filling curve.

Each document's hashed token counts are projected to three dimensions, whose Hilbert key
orders the corpus: similar documents are neighbours on the curve and share sequences. The
ordered documents are cut into sequences without gaps, so only the last one is padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.llm.encoding import Encoder, ranks_path
from linework.llm.tables import read_table, save, slices

SEQUENCE = 2048
END_OF_TEXT = 1
AXES = 3
AXIS_BITS = 16
HASHED_SIZE = 256


def hilbert_keys(points: np.ndarray, bits: int = AXIS_BITS) -> np.ndarray:
    """Positions of integer ``points`` (one row each) along the Hilbert curve through a cube
    with ``2 ** bits`` cells to a side."""
    x = points.T.astype(np.int64).copy()
    axes = len(x)
    level = 1 << (bits - 1)
    while level > 1:  # undo the turns and mirrorings of the finer sub-cubes
        low = level - 1
        for i in range(axes):
            mirrored = (x[i] & level) != 0
            swap = np.where(mirrored, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(mirrored, low, swap)
            x[i] ^= swap
        level >>= 1
    for i in range(1, axes):  # Gray code
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    level = 1 << (bits - 1)
    while level > 1:
        turn ^= np.where(x[-1] & level, level - 1, 0)
        level >>= 1
    x ^= turn
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(axes):
            keys = (keys << 1) | ((x[i] >> bit) & 1)
    return keys


def _projection() -> np.ndarray:
    return np.random.default_rng(7).standard_normal((HASHED_SIZE, AXES))


def curve_point(ids: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """The cell of a document: its damped, normalised hashed counts projected to the axes."""
    hashed = (ids.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(24)
    counts = np.sqrt(np.bincount(hashed, minlength=HASHED_SIZE))
    norm = np.linalg.norm(counts)
    at = counts @ projection / (norm or 1.0)
    side = 1 << AXIS_BITS
    return np.clip((at + 4) / 8 * side, 0, side - 1).astype(np.int64)


def encode_on_curve(docs: DataFrame, ranks: str) -> DataFrame:
    """``(doc_id, curve, tokens, ids)``: ids as little-endian 32-bit numbers, with the end id."""
    encoder, projection = Encoder(ranks), _projection()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            ids = [encoder.encode(t) for t in batch["text"]]
            points = np.array([curve_point(i, projection) for i in ids]).reshape(-1, AXES)
            whole = [np.append(i, END_OF_TEXT).astype("<u4") for i in ids]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "curve": hilbert_keys(points), "tokens": [len(i) for i in whole], "ids": [i.tobytes() for i in whole]}
            )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(encode, f"doc_id {doc_id}, curve BIGINT, tokens BIGINT, ids BINARY")


def pack(docs: DataFrame, ranks: str, sequence: int = SEQUENCE) -> DataFrame:
    """Every document's pieces in sequences of ``sequence`` tokens.

    Returns ``(doc_id, start, length, ids, doc_tokens, sequence_id, offset)``; ``ids`` holds
    the piece's tokens as little-endian 32-bit numbers. Null and empty texts have the end id
    alone. Repeated rows are packed each for itself, whatever their ``doc_id``.
    """
    # The id a row has from here on; it is stored, so it stays the same.
    encoded = save(encode_on_curve(docs, ranks).withColumn("row", F.monotonically_increasing_id()), "token-ids")

    # Sorting moves a few numbers for each document, not its tokens. Documents at one point
    # of the curve are spread by their row.
    spread = F.xxhash64("row")
    ranges = encoded.select("row", "curve", spread.alias("spread"), "tokens").repartitionByRange("curve", "spread")
    ordered = save(ranges.withColumn("part", F.spark_partition_id()), "curve-order")
    parts = ordered.groupBy("part").agg(F.sum("tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("curve", "spread").rowsBetween(Window.unboundedPreceding, -1)
    places = (
        ordered.withColumn("earlier", F.coalesce(F.sum("tokens").over(within), F.lit(0)))
        .join(F.broadcast(parts), "part")  # one row for each partition
        .select("row", (F.col("part_start") + F.col("earlier")).alias("place"))
    )

    first, end = F.col("place"), F.col("place") + F.col("tokens")

    def piece(number):
        start = F.greatest(number * sequence, first)
        length = F.least((number + 1) * sequence, end) - start
        return F.struct(
            (start - first).alias("start"),
            length.alias("length"),
            F.substr("ids", ((start - first) * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"),
            number.alias("sequence_id"),
            (start - number * sequence).alias("offset"),
        )

    numbers = F.sequence(F.floor(first / sequence), F.floor((end - 1) / sequence))
    return (
        encoded.join(save(places, "curve-places").hint("merge"), "row")
        .select("doc_id", F.col("tokens").alias("doc_tokens"), F.inline(F.transform(numbers, piece)))
        .select("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
    )


def packed_pieces(docs: DataFrame, ranks: str) -> DataFrame:
    """The pieces of :func:`pack` with a checksum in place of their tokens."""
    return pack(docs, ranks).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`packed_pieces` of the documents table in tokens of the 50k byte-level BPE."""
    return packed_pieces(read_table(spark, tables_dir, "documents"), ranks_path())
