"""Mixing sources to target weights by hierarchical budgets.

Documents form a tree, such as domain, language and source. A token budget flows from the
root to the leaves in proportion to weights. A node gets no more than its documents can
supply within the allowed epochs; what it cannot use goes to its siblings, and only what the
siblings cannot use either goes to the rest of the tree. Each leaf then takes whole epochs and
the beginning of one more, every epoch in a seeded order of its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.llm.tables import read_table, save, whole_row

SEED = 20260101
# Documents of a leaf that are ordered together when the end of its budget is looked for.
BUCKET_ROWS = 10_000
UNKNOWN = "(none)"


# Scripts written without blanks between words: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
UNSPACED = r"\u0E00-\u0FFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{323AF}"


def word_count(text: str = "text") -> Column:
    """The size of a document in the budgets: its white-space-delimited words.

    In scripts that put no blanks between words, every character counts as a word.
    """
    words = rf"[^\x20\x09-\x0D{UNSPACED}]+|[{UNSPACED}]"
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(words)).cast("long")


def _weight(path: Column, weights: Mapping[tuple[str, ...], float]) -> Column:
    if not weights:
        return F.lit(1.0)
    stated = F.create_map(*[F.lit(x) for k, w in weights.items() for x in ("\x1f".join(k), float(w))])
    return F.coalesce(F.try_element_at(stated, path), F.lit(1.0))


def share_out(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """``nodes`` with ``granted``: each parent's ``budget`` divided among its children.

    ``nodes`` has ``weight`` and ``supply`` for each child and its parent's ``budget``. Every
    child gets ``min(supply, weight * rate)`` with one rate for all siblings, the one that
    spends the budget or all supplies. Children of no weight get nothing.
    """
    ratio = F.when(F.col("weight") > 0, F.col("supply") / F.col("weight"))
    order = Window.partitionBy(*parent).orderBy(F.col("ratio").asc_nulls_last(), "name")
    smaller = order.rowsBetween(Window.unboundedPreceding, -1)
    larger = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("budget") - F.coalesce(F.sum("supply").over(smaller), F.lit(0))
    # With the smallest supplies spent in full, the rest share the remainder by weight; the
    # rate is highest exactly where no further child runs short.
    return (
        nodes.withColumn("ratio", ratio)
        .withColumn("rate", F.when(F.col("weight") > 0, F.greatest(left, F.lit(0)) / F.sum("weight").over(larger)))
        .withColumn("rate", F.max("rate").over(Window.partitionBy(*parent)))
        .withColumn("granted", F.when(F.col("weight") > 0, F.least(F.col("supply"), F.col("weight") * F.col("rate"))).otherwise(0.0))
        .drop("ratio", "rate")
    )


def leaf_budgets(leaves: DataFrame, depth: int, weights: Mapping[tuple[str, ...], float], share: float, epochs: int) -> DataFrame:
    """``leaves`` (``level0``..., ``tokens``) with ``granted`` tokens for each leaf.

    The budget is ``share`` of all tokens.
    """
    levels = [f"level{i}" for i in range(depth)]
    # A node supplies only what lies in leaves that may take something of what the node gets.
    open_below = [F.lit(True)]
    for i in range(depth - 1, 0, -1):
        open_below.insert(0, open_below[0] & (_weight(F.concat_ws("\x1f", *levels[: i + 1]), weights) > 0))
    granted = leaves.agg((F.sum("tokens") * share).alias("granted"))
    for i in range(depth):
        above, here = levels[:i], levels[: i + 1]
        nodes = (
            leaves.groupBy(*here)
            .agg((F.sum(F.when(open_below[i], F.col("tokens")).otherwise(0)) * F.lit(float(epochs))).alias("supply"))
            .withColumn("name", F.col(here[-1]))
            .withColumn("weight", _weight(F.concat_ws("\x1f", *here), weights))
        )
        budgets = granted.withColumnRenamed("granted", "budget")
        nodes = nodes.join(budgets, above) if above else nodes.crossJoin(F.broadcast(budgets))
        granted = share_out(nodes, above).select(*here, "granted")
    return leaves.join(granted, levels)


def _taken(
    docs: DataFrame,
    levels: Sequence[Column],
    weights: Mapping[tuple[str, ...], float],
    share: float,
    epochs: int,
    seed: int,
) -> DataFrame:
    """The columns of :func:`mix`, with those of ``docs`` in one column ``row``."""
    names = [f"level{i}" for i in range(len(levels))]
    path = F.struct(*[F.coalesce(c.cast("string"), F.lit(UNKNOWN)).alias(n) for c, n in zip(levels, names)])
    identity = F.xxhash64("doc_id", "text")
    sized = save(docs.select(path.alias("path"), identity.alias("identity"), word_count().alias("tokens")), "mix-sizes")

    leaves = save(
        sized.groupBy(*[F.col(f"path.{n}").alias(n) for n in names]).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows")),
        "mix-leaves",
    )
    budgets = leaf_budgets(leaves, len(levels), weights, share, epochs)
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("granted") / F.col("tokens") + 1e-9)).otherwise(1)
    plan = save(
        budgets.withColumn("whole", F.least(whole, F.lit(epochs)).cast("int"))
        .withColumn("rest", F.greatest(F.col("granted") - F.col("whole") * F.col("tokens"), F.lit(0.0)))
        .select(F.struct(*names).alias("path"), "whole", "rest", F.ceil(F.col("rows") / BUCKET_ROWS).alias("buckets")),
        "mix-plan",
    )
    last = plan.join(_last_places(sized, plan, seed), "path", "left").select("path", "whole", "last")
    last = save(last, "mix-ends")

    placed = docs.select(whole_row(docs), path.alias("path"), identity.alias("identity"), word_count().alias("tokens")).join(last, "path")
    place = _place("identity", "whole", seed)
    taken = F.col("whole") + F.when(place <= F.col("last"), 1).otherwise(0)
    picked = placed.withColumn("taken", taken).where("taken > 0")
    return picked.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("taken") - 1))).select(
        "row", F.struct("path", "tokens", "epoch").alias("mix")
    )


def mix(
    docs: DataFrame,
    levels: Sequence[Column],
    weights: Mapping[tuple[str, ...], float],
    share: float = 1.0,
    epochs: int = 4,
    seed: int = SEED,
) -> DataFrame:
    """The rows of ``docs`` that the mixture takes, once for each epoch that takes them.

    ``levels`` are the tree's levels from the root; ``weights`` maps paths of level values to
    weights relative to their siblings (1 where unstated). Adds a column ``mix`` with the
    fields ``path``, ``tokens`` and ``epoch`` (from 0), in place of any such column of ``docs``. Unknown level
    values form a leaf of their own. A leaf's last document is taken whole, so a leaf exceeds its budget by less than
    one document, or one group of rows that repeat an id and text. Empty documents cost
    nothing and are taken with the epoch that reaches them.
    """
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c.lower() != "mix"]
    return _taken(docs, levels, weights, share, epochs, seed).select(*kept, "mix")


def _place(identity: str, epoch: str, seed: int) -> Column:
    """A document's place in the order of an epoch, from 0 up to 1."""
    return F.shiftrightunsigned(F.xxhash64(F.col(identity), F.col(epoch), F.lit(seed)), 11) / F.lit(float(1 << 53))


def _last_places(sized: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """``(path, last)``: the place of the last document within each leaf's part epoch.

    Places are cut into buckets of some thousand documents. Totals find the bucket in which
    the budget ends; only that bucket's rows are put in order.
    """
    placed = (
        sized.join(plan.where("rest > 0"), "path")
        .withColumn("place", _place("identity", "whole", seed))
        .withColumn("bucket", F.floor(F.col("place") * F.col("buckets")))
    )
    totals = placed.groupBy("path", "bucket").agg(F.sum("tokens").alias("total"), F.first("rest").alias("rest"))
    before = Window.partitionBy("path").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        totals.withColumn("before", F.coalesce(F.sum("total").over(before), F.lit(0)))
        .where("before < rest")
        .groupBy("path")
        .agg(F.max(F.struct("bucket", "before")).alias("end"))
        .select("path", "end.*")
    )
    ends = save(ends, "mix-last-buckets")
    same_place = placed.join(ends, ["path", "bucket"]).groupBy("path", "place").agg(
        F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"), F.first("before").alias("before")
    )
    earlier = Window.partitionBy("path").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return (
        same_place.withColumn("start", F.col("before") + F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
        .where("start < rest")
        .groupBy("path")
        .agg(F.max("place").alias("last"))
    )


def length_class(text: str = "text") -> Column:
    """``long`` for texts of at least 2,000 UTF-8 bytes, else ``short``."""
    return F.when(F.octet_length(text) >= 2000, "long").otherwise("short")


# Long documents and English lead; all other siblings count alike.
WEIGHTS = {("long",): 2.0, ("long", "en"): 2.0, ("short", "en"): 2.0}


def _levels() -> list[Column]:
    return [length_class(), F.col("lang"), F.col("source")]


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixture of the documents table by length class, language and source, as large as
    the table itself, with scarce leaves repeated up to four times."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return mix(docs, _levels(), WEIGHTS).select(
        "doc_id",
        F.col("mix.path.level0").alias("domain"),
        F.col("mix.path.level1").alias("lang"),
        F.col("mix.path.level2").alias("source"),
        F.col("mix.tokens").alias("tokens"),
        F.col("mix.epoch").alias("epoch"),
    )


def mix_once(docs: DataFrame, share: float = 0.8) -> DataFrame:
    """The documents of a mixture of ``share`` of all tokens that repeats none of them."""
    return _taken(docs, _levels(), WEIGHTS, share, 1, SEED).select("row.*")
