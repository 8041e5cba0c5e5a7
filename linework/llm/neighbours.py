"""Approximate nearest neighbours by cosine with an NN-descent graph and greedy search.

Equal vectors are one node. Each node starts with its best neighbours among those next to it
on a few space-filling curves. Then, round by round, all neighbours of a node are compared with
each other, since a neighbour of a neighbour is often a neighbour, and every node keeps its
best. A query walks the finished graph from its own neighbourhood towards better nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.llm.packing import hilbert_keys
from linework.llm.tables import broadcast_if_small, read_table, save

DEGREE = 16
CURVES = 4
CURVE_AXES = 4
CURVE_BITS = 15
# Nodes next to each other on a curve that are compared with each other.
STRETCH = 256
ROUNDS = 8
# Centres whose neighbourhoods one task compares at a time.
CENTRES = 512
# Better neighbours that one neighbourhood proposes to each of its nodes.
PROPOSALS = 6
POOL = 480
EXPANDED = 120


def _matrix(vectors: pd.Series, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), kind).reshape(len(vectors), -1)


def valid_vectors(table: DataFrame) -> DataFrame:
    """``(vec_id, vector, content)`` of the vectors that a cosine is defined for.

    Null, empty and zero vectors, those with null or non-finite components, and those of
    another length than most take no part. ``vector`` holds the components as 64-bit floats.
    """
    table = table.where("vec_id IS NOT NULL AND size(embedding) > 0")
    lengths = table.groupBy(F.size("embedding").alias("n")).agg(F.count("*").alias("rows"))
    common = lengths.orderBy(F.desc("rows"), "n").first()
    size = common["n"] if common else 0

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from xxhash import xxh3_128_digest

        for batch in batches:
            rows = np.array([np.asarray(v, np.float64) for v in batch["embedding"]], np.float64).reshape(-1, size) + 0.0
            with np.errstate(over="ignore"):
                norms = np.sqrt((rows * rows).sum(axis=1))
            good = np.isfinite(norms) & (norms > 0)
            data = [r.tobytes() for r in rows[good]]
            yield pd.DataFrame({"vec_id": batch["vec_id"][good], "vector": data, "content": [xxh3_128_digest(d) for d in data]})

    chosen = table.where(F.size("embedding") == size).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    return chosen.mapInPandas(check, "vec_id BIGINT, vector BINARY, content BINARY")


def _best(edges: DataFrame, per: str, count: int, *, by: str = "sim", tie: str = "other") -> DataFrame:
    """The ``count`` rows with the highest ``by`` for each value of ``per``."""
    order = Window.partitionBy(per).orderBy(F.desc(by), tie)
    return edges.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count).drop("place")


def _first_edges(nodes: DataFrame, curve: int) -> DataFrame:
    """``(node, other, sim)``: the best neighbours along one curve."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            unit = _matrix(batch["unit"], "<f4") if len(batch) else np.empty((0, 1), np.float32)
            axes = np.random.default_rng(100 + curve).standard_normal((unit.shape[1], CURVE_AXES))
            side = 1 << CURVE_BITS
            cells = np.clip((unit @ axes + 3) / 6 * side, 0, side - 1).astype(np.int64)
            yield batch.assign(curve=hilbert_keys(cells, CURVE_BITS))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), STRETCH):
                stretch = batch.iloc[max(0, min(i, len(batch) - STRETCH)) : i + STRETCH]
                ids, unit = stretch["node"].to_numpy(), _matrix(stretch["unit"], "<f4")
                sims = unit @ unit.T
                np.fill_diagonal(sims, -np.inf)
                count = min(DEGREE, len(ids) - 1)
                if count > 0:
                    near = np.argpartition(-sims, count - 1, axis=1)[:, :count]
                    yield pd.DataFrame(
                        {"node": np.repeat(ids, count), "other": ids[near].ravel(), "sim": np.take_along_axis(sims, near, 1).ravel()}
                    )

    placed = nodes.mapInPandas(place, "node BIGINT, unit BINARY, curve BIGINT")
    ordered = placed.repartitionByRange("curve", "node").sortWithinPartitions("curve", "node")
    return ordered.mapInPandas(compare, "node BIGINT, other BIGINT, sim FLOAT")


def _compare_neighbourhoods(edges: DataFrame, nodes: DataFrame, tasks: int) -> DataFrame:
    """``(node, other, sim)``: better neighbours found among the neighbours of each centre."""
    worst = edges.groupBy("node").agg(F.when(F.count("*") >= DEGREE, F.min("sim")).otherwise(-2.0).cast("float").alias("worst"))
    members = nodes.join(worst, "node", "left").withColumnRenamed("node", "member")
    outward = edges.select(F.col("node").alias("centre"), F.col("other").alias("member"), "new", "sim")
    inward = edges.select(F.col("other").alias("centre"), F.col("node").alias("member"), "new", "sim")
    # A node may be near to very many others; the nearest of them stand for its inward side.
    around = outward.unionByName(_best(inward, "centre", DEGREE, tie="member"))
    around = around.groupBy("centre", "member").agg(F.max("new").alias("new"))

    def compare(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values(["centre", "member"], kind="stable")
        _, first, counts = np.unique(batch["centre"].to_numpy(), return_index=True, return_counts=True)
        ids, new = batch["member"].to_numpy(), batch["new"].to_numpy(bool)
        worst, unit = batch["worst"].fillna(-2.0).to_numpy(np.float32), _matrix(batch["unit"], "<f4")
        slots = np.arange(counts.max())
        present = slots < counts[:, None]
        at = np.where(present, first[:, None] + slots, 0)
        found = []
        for i in range(0, len(at), 64):
            rows, here = at[i : i + 64], present[i : i + 64]
            group = unit[rows]
            sims = group @ group.transpose(0, 2, 1)
            wanted = here[:, :, None] & here[:, None, :] & (new[rows][:, :, None] | new[rows][:, None, :])
            wanted &= ids[rows][:, :, None] != ids[rows][:, None, :]
            sims = np.where(wanted & (sims > worst[rows][:, :, None]), sims, -np.inf)
            count = min(PROPOSALS, sims.shape[2])
            near = np.argpartition(-sims, count - 1, axis=2)[:, :, :count]
            best = np.take_along_axis(sims, near, 2)
            c, m, p = np.nonzero(np.isfinite(best))
            found.append((ids[rows[c, m]], ids[rows[c, near[c, m, p]]], best[c, m, p]))
        node, other, sim = (np.concatenate(x) for x in zip(*found))
        return pd.DataFrame({"node": node, "other": other, "sim": sim}).drop_duplicates(["node", "other"])

    dealt = around.join(members, "member").withColumn("task", F.pmod(F.xxhash64("centre"), F.lit(tasks)))
    return dealt.groupBy("task").applyInPandas(compare, "node BIGINT, other BIGINT, sim FLOAT")


def build_graph(nodes: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``(node, other, sim)``: about the ``DEGREE`` nearest others of each of ``nodes``.

    ``nodes`` is a saved table of ``node`` and ``unit``, a vector of length 1 as 32-bit floats.
    Rounds end early once hardly any neighbour changes.
    """
    total = nodes.count()
    tasks = total // CENTRES + 1
    edges = _first_edges(nodes, 0)
    for curve in range(1, CURVES):
        edges = edges.unionByName(_first_edges(nodes, curve))
    edges = edges.groupBy("node", "other").agg(F.max("sim").alias("sim")).withColumn("new", F.lit(True))
    edges = save(_best(edges, "node", DEGREE), "graph-start")
    for _ in range(rounds):
        found = _compare_neighbourhoods(edges, nodes, tasks).withColumn("new", F.lit(True))
        both = edges.withColumn("new", F.lit(False)).unionByName(found).repartition("node")
        merged = both.groupBy("node", "other").agg(F.max("sim").alias("sim"), F.min("new").alias("new"))
        edges = save(_best(merged, "node", DEGREE), "graph-round")
        if edges.where("new").count() <= 0.01 * DEGREE * total:
            break
    return edges.select("node", "other", "sim")


def search_graph(graph: DataFrame, nodes: DataFrame, starts: DataFrame) -> DataFrame:
    """``(query, other, sim)``: the best nodes that a greedy walk finds for each query node.

    ``starts`` has the nodes to search for as ``query``. Each step follows the edges of the
    best nodes not yet followed, in both directions, until the best ``POOL`` are all followed.
    """
    links = graph.unionByName(graph.select(F.col("other").alias("node"), F.col("node").alias("other"), "sim"))
    links = save(_best(links.dropDuplicates(["node", "other"]), "node", 2 * DEGREE).select("node", "other"), "graph-links")
    target = save(starts.join(nodes, starts["query"] == nodes["node"]).select("query", F.col("unit").alias("wanted")), "queries")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                sims = np.einsum("ij,ij->i", _matrix(batch["wanted"], "<f4"), _matrix(batch["unit"], "<f4"))
                yield pd.DataFrame({"query": batch["query"], "other": batch["other"], "sim": sims, "followed": False})

    pool = save(target.select("query", F.col("query").alias("other"), F.lit(1.0).cast("float").alias("sim"), F.lit(False).alias("followed")), "search-start")
    while True:
        frontier = _best(pool.where("NOT followed"), "query", EXPANDED).select("query", F.col("other").alias("node"))
        frontier = save(frontier, "search-frontier")
        if frontier.isEmpty():
            break
        reached = frontier.join(links, "node").select("query", "other").distinct().join(pool.select("query", "other"), ["query", "other"], "left_anti")
        vectors = nodes.withColumnRenamed("node", "other")
        seen = reached.join(vectors, "other").join(broadcast_if_small(target, 100_000), "query").mapInPandas(compare, "query BIGINT, other BIGINT, sim FLOAT, followed BOOLEAN")
        now = frontier.select("query", F.col("node").alias("other"), F.lit(True).alias("now"))
        kept = pool.join(now, ["query", "other"], "left").select("query", "other", "sim", (F.col("followed") | F.col("now").isNotNull()).alias("followed"))
        pool = save(_best(kept.unionByName(seen), "query", POOL), "search-pool")
    return pool.select("query", "other", "sim")


def nearest(table: DataFrame, queries: str, count: int = 5) -> DataFrame:
    """The ``count`` nearest other rows of every row of ``table`` that meets ``queries``.

    ``table`` has ``vec_id`` and ``embedding``; ``queries`` is a SQL condition on ``vec_id``.
    Returns ``(query_id, rank, vec_id, score)``, nearest first by exact cosine, equal scores by
    ``vec_id``. Rows without a valid vector (see :func:`valid_vectors`) take no part. Of equal
    vectors, the first ``count + 1`` ids are candidates, as many as any result can hold.
    """
    vectors = save(valid_vectors(table).dropDuplicates(["vec_id"]), "vectors")
    same = save(vectors.groupBy("content").agg(F.min("vec_id").alias("node")), "vector-nodes")

    def shorten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = _matrix(batch["vector"], "<f8")
                unit = (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype("<f4")
                yield pd.DataFrame({"node": batch["vec_id"], "unit": [u.tobytes() for u in unit]})

    firsts = vectors.join(same, vectors["vec_id"] == same["node"]).select("vec_id", "vector")
    nodes = save(firsts.mapInPandas(shorten, "node BIGINT, unit BINARY"), "nodes")
    members = vectors.select("vec_id", "content").join(same, "content").select("vec_id", "node")
    asked = save(members.where(queries).withColumnRenamed("vec_id", "query_id"), "asked")

    found = search_graph(build_graph(nodes), nodes, asked.select(F.col("node").alias("query")).distinct())
    first = members.withColumn("place", F.row_number().over(Window.partitionBy("node").orderBy("vec_id")))
    first = first.where(F.col("place") <= count + 1).select(F.col("node").alias("other"), "vec_id")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                a, b = _matrix(batch["wanted"], "<f8"), _matrix(batch["vector"], "<f8")
                norms = np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1))
                yield pd.DataFrame({"query": batch["query"], "vec_id": batch["vec_id"], "score": (a * b).sum(axis=1) / norms})

    exact = vectors.select("vec_id", "vector")
    wanted = exact.select(F.col("vec_id").alias("query"), F.col("vector").alias("wanted"))
    pairs = found.select("query", "other").join(first, "other").join(exact, "vec_id").join(wanted, "query")
    scored = pairs.mapInPandas(measure, "query BIGINT, vec_id BIGINT, score DOUBLE")
    best = save(_best(scored, "query", count + 1, by="score", tie="vec_id"), "nearest")
    answers = asked.join(best, asked["node"] == best["query"]).where("vec_id <> query_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = answers.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= count)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest others of every embedding whose id is divisible by 50."""
    return nearest(read_table(spark, tables_dir, "embeddings"), "vec_id % 50 = 0")
