"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

A document is its set of distinct five-word shingles. One permutation scatters the shingles
over a circle; a second one, shifted by one place for each coordinate, ranks them; the lowest
ranks are the signature. Bands of the signature put similar documents into common buckets.

Each bucket is then searched for links with the full sets. The search follows links from
document to document within the bucket and returns the connected groups, not all pairs; it
first drops documents that have too few shingles in common with all others together. Buckets
with the same members are searched once; a very large one is searched in pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm.tables import broadcast_if_small, read_table, save, slices, whole_row

SHINGLE_WORDS = 5
CIRCLE_BITS = 20
# Shingles that one search holds in memory at a time, 8 bytes each.
SEARCH_SHINGLES = 1_000_000
CACHED_WORDS = 300_000


@dataclass(frozen=True)
class Bands:
    """Signature layout: ``count`` bands of ``rows`` coordinates each."""

    count: int
    rows: int

    @classmethod
    def for_similarity(cls, percent: int, missed: float = 1e-6) -> Bands:
        """Enough bands that a pair just at ``percent`` shares none with chance ``missed``."""
        rows = 8 if percent >= 85 else 6 if percent >= 75 else 4
        return cls(int(np.ceil(np.log(missed) / np.log1p(-((percent / 100) ** rows)))), rows)


class Shingler:
    """Hashes a text's distinct shingles to sorted 64-bit numbers."""

    def __init__(self) -> None:
        self._words: dict[bytes, bytes] = {}
        self._factors = (np.random.default_rng(11).integers(1, 1 << 62, SHINGLE_WORDS, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)

    def _hashes(self, words: list[bytes]) -> np.ndarray:
        from xxhash import xxh3_64_digest

        known = self._words
        if len(known) > CACHED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = xxh3_64_digest(word)
        return np.frombuffer(b"".join(map(known.__getitem__, words)), dtype=">u8").astype(np.uint64)

    def __call__(self, text: bytes | None) -> np.ndarray:
        # bytes.lower() changes A-Z alone, and bytes.split() splits at ASCII white space alone.
        words = text.lower().split() if text else []
        if not words:
            return np.empty(0, np.uint64)
        hashes = self._hashes(words)
        span = min(SHINGLE_WORDS, len(hashes))
        count = len(hashes) - span + 1
        mixed = np.full(count, span, np.uint64)
        for i in range(span):
            mixed += hashes[i : i + count] * self._factors[i]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        return np.unique(mixed)


class CirculantMinHash:
    """Signatures from two permutations, the second shifted by one for each coordinate."""

    def __init__(self, bands: Bands) -> None:
        size = bands.count * bands.rows
        ranks = np.random.default_rng(13).permutation(1 << CIRCLE_BITS).astype(np.uint32)
        self._windows = np.lib.stride_tricks.sliding_window_view(np.append(ranks, ranks[: size - 1]), size)
        self._bands = bands
        self._factors = np.random.default_rng(17).integers(1, 1 << 62, bands.rows, dtype=np.uint64) | np.uint64(1)
        self._offsets = np.arange(bands.count, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        """One hash for each band."""
        # The hash's high bits are the first permutation: they scatter shingles on the circle.
        places = (shingles >> np.uint64(64 - CIRCLE_BITS)).astype(np.int64)
        signature = self._windows[places[:1]][0]
        for i in range(0, len(places), 512):
            signature = np.minimum(signature, self._windows[places[i : i + 512]].min(axis=0))
        keys = (signature.reshape(self._bands.count, -1).astype(np.uint64) * self._factors).sum(axis=1) + self._offsets
        keys ^= keys >> np.uint64(31)
        return (keys * np.uint64(0xBF58476D1CE4E5B9)).view(np.int64)


def _digest(shingles: np.ndarray) -> bytes:
    from xxhash import xxh3_128_digest

    return xxh3_128_digest(shingles)


def text_hash() -> Column:
    """Tells apart the texts of rows that share a ``doc_id``."""
    return F.xxhash64("text").alias("text_hash")


def _sign(docs: DataFrame, bands: Bands) -> DataFrame:
    """``(doc_id, text_hash, n_shingles, content, bands)``; ``content`` identifies the shingle set."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, signer = Shingler(), CirculantMinHash(bands)
        for batch in slices(batches):
            sets = [shingler(t) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_shingles": [len(s) for s in sets],
                    "content": [_digest(s) if len(s) else None for s in sets],
                    "bands": [signer(s) if len(s) else None for s in sets],
                }
            )

    return docs.select("doc_id", text_hash(), F.col("text").cast("binary").alias("text")).mapInPandas(
        sign, "doc_id BIGINT, text_hash BIGINT, n_shingles BIGINT, content BINARY, bands ARRAY<BIGINT>"
    )


def _fetch_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(node, shingles)`` of the sets that ``wanted`` (``node``, ``doc_id``, ``content``) names.

    Other texts under the same ``doc_id`` are left out.
    """

    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        for batch in slices(batches):
            sets = [shingler(t) for t in batch["text"]]
            same = [len(s) > 0 and _digest(s) == content for s, content in zip(sets, batch["content"])]
            yield pd.DataFrame({"node": batch["node"], "shingles": [s.tobytes() for s in sets]})[same]

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.join(broadcast_if_small(wanted), "doc_id").mapInPandas(shingle, "node BIGINT, shingles BINARY")


def linked_groups(sets: list[np.ndarray], percent: int) -> list[list[int]]:
    """Connected groups of two or more ``sets``, as positions.

    Sets are linked if ``100 * intersection >= percent * union``, in whole numbers.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    # What a set shares with all others together bounds what it shares with any one.
    shared = np.add.reduceat((counts > 1)[codes].astype(np.int64), starts)
    left = np.flatnonzero(100 * shared >= percent * sizes)
    own = np.split(codes, starts[1:])
    marks = np.zeros(len(counts), np.int64)
    groups = []
    while len(left) > 1:
        group, reached = [int(left[0])], 0
        left = left[1:]
        packed = len(left)
        flat = np.concatenate([own[i] for i in left])
        at = np.concatenate([[0], np.cumsum(sizes[left])[:-1]])
        unseen = np.ones(packed, bool)
        while reached < len(group) and unseen.any():
            here = group[reached]
            reached += 1
            marks[own[here]] = 1
            common = np.add.reduceat(marks[flat], at)
            marks[own[here]] = 0
            near = unseen & (100 * common >= percent * (sizes[here] + sizes[left] - common))
            group += left[near].tolist()
            unseen &= ~near
            if unseen.any() and 2 * unseen.sum() < packed:  # go on with what is left
                left = left[unseen]
                packed, unseen = len(left), np.ones(len(left), bool)
                flat = np.concatenate([own[i] for i in left])
                at = np.concatenate([[0], np.cumsum(sizes[left])[:-1]])
        left = left[unseen]
        if len(group) > 1:
            groups.append(group)
    return groups


def _buckets(banded: DataFrame) -> DataFrame:
    """``(key, blocks)`` of the buckets to search: two members or more, no membership twice."""
    buckets = banded.groupBy("key").agg(
        F.count("*").alias("members"),
        F.min("node").alias("first"),
        F.sum("n_shingles").alias("weight"),
        F.bit_xor(F.xxhash64("node")).alias("membership"),
    )
    distinct = buckets.where("members > 1").groupBy("members", "first", "weight", "membership").agg(F.min("key").alias("key"))
    # Two blocks make one search; a bucket that fits into one search is a single block.
    blocks = F.when(F.col("weight") <= SEARCH_SHINGLES, 1).otherwise(F.ceil(2 * F.col("weight") / SEARCH_SHINGLES))
    return distinct.select("key", "weight", blocks.cast("int").alias("blocks"))


def find_links(docs: DataFrame, distinct: DataFrame, owners: DataFrame, percent: int) -> DataFrame:
    """``(a, b)``: links that join each connected group found in any bucket to its smallest node.

    A node is a distinct shingle set. ``distinct`` has ``node``, ``n_shingles`` and ``bands``;
    ``owners`` has each ``node`` with its ``content`` and the ``doc_id`` of a document that holds it.
    """
    banded = distinct.select("node", "n_shingles", F.explode("bands").alias("key"))
    buckets = broadcast_if_small(save(_buckets(banded), "near-buckets"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    members = (
        banded.join(buckets, "key")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("node", "n_shingles", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("search"))
    )
    members = save(members, "near-members")
    weight = members.agg(F.coalesce(F.sum("n_shingles"), F.lit(0)).alias("w")).first()["w"]
    tasks = int(weight // SEARCH_SHINGLES) + 1
    candidates = save(owners.join(members.select("node").distinct(), "node"), "near-candidates")
    sets = save(_fetch_sets(docs, candidates), "near-sets")

    def search(batch: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, bucket in batch.groupby("search", sort=False):
            ids = bucket["node"].to_numpy()
            if len(ids) > 1:
                for group in linked_groups([np.frombuffer(s, np.uint64) for s in bucket["shingles"]], percent):
                    found = ids[group]
                    links += [(found.min(), i) for i in found if i != found.min()]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    # Searches are dealt to groups that hold about one search's worth of shingles each.
    return (
        members.select("node", "search", F.pmod(F.xxhash64("search"), F.lit(tasks)).alias("task"))
        .join(sets, "node")
        .groupBy("task")
        .applyInPandas(search, "a BIGINT, b BIGINT")
    )


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node: the smallest node it can reach.

    Each round ties every node's neighbours to the smallest of them, first the larger
    neighbours, then the others, until nothing changes.
    """
    edges = save(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = save(large, "links-large")
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = save(small.select("e.*").where("u <> v").distinct(), "links-small")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now


def _decide(docs: DataFrame, percent: int) -> DataFrame:
    """The columns of :func:`near_copies` and ``text_hash``."""
    bands = Bands.for_similarity(percent)
    signed = save(_sign(docs, bands), "signatures")
    identified = signed.where("doc_id IS NOT NULL AND content IS NOT NULL")
    same = identified.groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
    # The number a set has from here on; it is stored, so it stays the same.
    same = save(same.withColumn("node", F.monotonically_increasing_id()), "equal-sets")
    owners = same.select("node", "doc_id", "content")
    distinct = identified.join(owners, ["doc_id", "content"]).dropDuplicates(["node"]).select("node", "n_shingles", "bands")
    groups = components(find_links(docs.where("doc_id IS NOT NULL"), save(distinct, "distinct-sets"), owners, percent))
    groups = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
    grouped = same.join(groups, "node", "left").where("n > 1 OR component IS NOT NULL")
    grouped = save(grouped.select("content", "doc_id", F.coalesce("component", "node").alias("component")), "set-components")
    # The smallest id of a component stays, with one of its texts if several share that id.
    roots = grouped.groupBy("component").agg(F.min(F.struct("doc_id", "content")).alias("root"))
    roots = grouped.join(roots, "component").select(
        "content", F.col("root.doc_id").alias("root"), (F.col("content") == F.col("root.content")).alias("has_root")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return signed.select("doc_id", "text_hash", "n_shingles", "content").join(save(roots, "set-roots"), "content", "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        component.alias("component_id"),
        (F.col("doc_id").eqNullSafe(component) & F.coalesce("has_root", F.lit(True))).alias("kept"),
    )


def near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Documents are linked at a Jaccard similarity of ``percent`` / 100 or more. ``component_id``
    is the smallest ``doc_id`` that a document reaches over links; that document is kept. Texts
    with fewer than five words have one shingle; null and blank texts have none and no links.
    Rows that repeat a ``doc_id`` and its text get one decision; different texts under one ``doc_id``
    are decided each for itself. A row without a ``doc_id`` has no component and is kept.
    """
    return _decide(docs, percent).drop("text_hash")


def drop_near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without all but one document of each near-duplicate group."""
    dropped = save(_decide(docs, percent).where("NOT kept").select("doc_id", "text_hash").distinct(), "near-copies")
    hashed = docs.select("doc_id", text_hash(), whole_row(docs))
    return hashed.join(broadcast_if_small(dropped), ["doc_id", "text_hash"], "left_anti").select("row.*")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`near_copies` of the documents table at a similarity of 0.85."""
    return near_copies(read_table(spark, tables_dir, "documents"), percent=85)
