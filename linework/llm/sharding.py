"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every shard has many points on a ring; a row belongs to the first point clockwise of its own
position. A shard takes no more than its share of the rows: rows that find it full go on
clockwise to the next point of a shard with room. Counts are therefore at most one apart, and
another shard moves little more than its own share of rows.

Rows are counted in a fixed number of ring cells. The ring is filled from these counts alone,
as ranges of ranks within each cell; a row's rank in its cell then gives its shard and slot.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.llm.tables import read_table, save

CELL_BITS = 14
SHARDS = 16
POINTS = 128


def _points(shards: int, points: int) -> list[tuple[int, int]]:
    """``(cell, shard)`` of every virtual node, clockwise."""
    cells = 1 << CELL_BITS
    return sorted((zlib.crc32(f"shard {s} point {p}".encode()) % cells, s) for s in range(shards) for p in range(points))


def fill_ring(counts: dict[int, int], shards: int, points: int = POINTS) -> list[tuple[int, int, int, int, int]]:
    """Ranges ``(cell, first, end, shard, slot)`` that give ``counts[cell]`` rows their places.

    Rows with ranks ``first`` to ``end - 1`` of a cell go to ``shard``, from ``slot`` on. The
    number of ranges is at most the number of cells that hold rows, plus the points passed
    by ranges that were cut because a shard became full.
    """
    ring = _points(shards, points)
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    ranges = []
    at = [cell for cell, _ in ring]
    waiting = [(bisect_left(at, cell) % len(ring), cell, 0, n) for cell, n in sorted(counts.items()) if n]
    while waiting:
        passed_on = []
        for point, cell, first, end in waiting:
            shard = ring[point][1]
            taken = min(end - first, room[shard] - used[shard])
            if taken:
                ranges.append((cell, first, first + taken, shard, used[shard]))
                used[shard] += taken
            if first + taken < end:
                passed_on.append(((point + 1) % len(ring), cell, first + taken, end))
        waiting = passed_on
    return ranges


def assign_shards(docs: DataFrame, shards: int = SHARDS, points: int = POINTS) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 1. Slots of a shard run from 0 without gaps. A
    null text has no bytes; rows without a ``doc_id`` are placed by their text; repeated rows
    each get a slot of their own. An empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = save(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
        )
        # Null arguments do not change the hash: the text's checksum counts only without an id.
        .withColumn("position", F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text_crc32"))))
        .withColumn("cell", F.shiftrightunsigned("position", 64 - CELL_BITS).cast("int")),
        "ring-positions",
    )
    # At most 2 ** CELL_BITS counts, whatever the input's size.
    counts = {r["cell"]: r["count"] for r in rows.groupBy("cell").count().toLocalIterator()}
    ranges = docs.sparkSession.createDataFrame(
        fill_ring(counts, shards, points), "cell INT, first BIGINT, end BIGINT, shard INT, slot BIGINT"
    )
    order = Window.partitionBy("cell").orderBy("position", "doc_id", "text_crc32", "size")
    ranked = rows.withColumn("rank", F.row_number().over(order).cast("long") - 1)
    same = (ranked["cell"] == ranges["cell"]) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    return ranked.join(F.broadcast(ranges), same).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("rank") - F.col("first")).alias("slot")
    )


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table in 16 shards whose row counts are at most one apart.

    ``grown_shard`` is null: where a row goes depends on how full the shards are, so one more
    shard may also move a few rows between the others.
    """
    return assign_shards(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
