"""A stored inverted index that is brought up to date file by file.

The index lies in one folder. Each refresh adds a layer with the word counts of the files that were
added or changed, and a version: a table of all current files, with the layer that holds the words of
each. Unchanged files are not indexed again, and the words of removed files are no longer
reached. A version counts once it is written in full, so readers switch to it in one step, and a refresh
that was stopped changes nothing; the next one writes the same layer and version anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions import file_name, tokens
from linework.session import checkpoint_root, child_names, path_exists

VERSION_SCHEMA = "path STRING, fingerprint STRING, layer INT"
LAYER_SCHEMA = "path STRING, word STRING, tf BIGINT"
# Files, a path and a few numbers each, whose list may be sent whole to every executor.
MAX_BROADCAST_FILES = 500_000


def latest_version(spark: SparkSession, location: str) -> int:
    """The number of the newest complete version; 0 if there is no index yet."""
    folders = [n for n in child_names(spark, f"{location}/versions") if n.startswith("version-")]
    complete = [n for n in folders if path_exists(spark, f"{location}/versions/{n}/_SUCCESS")]
    return max((int(n.removeprefix("version-")) for n in complete), default=0)


def _files_of(spark: SparkSession, location: str, version: int) -> DataFrame:
    if not version:
        return spark.createDataFrame([], VERSION_SCHEMA)
    return spark.read.schema(VERSION_SCHEMA).parquet(f"{location}/versions/version-{version}")


def _small(files: DataFrame) -> DataFrame:
    return F.broadcast(files) if files.count() <= MAX_BROADCAST_FILES else files


def file_changes(files: DataFrame, known: DataFrame) -> DataFrame:
    """``(path, fingerprint, layer, change)`` of every file that is there now or was indexed.

    ``change`` is ``added``, ``changed``, ``removed`` or NULL. ``files`` has ``path`` and ``content``; rows with the same path
    are one file. ``known`` is a version of the index. Contents are compared by their digests.
    """
    digests = files.select("path", F.sha2(F.coalesce("content", F.lit("")), 256).alias("digest"))
    now = digests.groupBy("path").agg(F.sha2(F.array_join(F.sort_array(F.collect_list("digest")), ""), 256).alias("now"))
    change = (
        F.when(F.col("fingerprint").isNull(), "added")
        .when(F.col("now").isNull(), "removed")
        .when(F.col("now") != F.col("fingerprint"), "changed")
    )
    return now.join(known, "path", "full").select("path", F.col("now").alias("fingerprint"), "layer", change.alias("change"))


def refresh_index(files: DataFrame, location: str) -> DataFrame:
    """Bring the index at ``location`` in line with ``files`` (``path``, ``content``), or start it.

    Returns the :func:`file_changes` that were made. Only one refresh of an index may run at a time.
    """
    spark = files.sparkSession
    version = latest_version(spark, location)
    layer = version + 1
    checkpoint_root(spark)
    changes = file_changes(files, _files_of(spark, location, version)).checkpoint()
    fresh = changes.where("change IN ('added', 'changed')").select("path")
    words = files.join(_small(fresh), "path", "left_semi").select("path", F.explode(tokens("content")).alias("word"))
    counts = words.groupBy("path", "word").agg(F.count(F.lit(1)).alias("tf"))
    counts.write.mode("overwrite").parquet(f"{location}/layers/layer-{layer}")
    current = changes.where("change IS NULL OR change <> 'removed'")
    holds = F.when(F.col("change").isNull(), F.col("layer")).otherwise(layer).alias("layer")
    current.select("path", "fingerprint", holds).write.mode("overwrite").parquet(f"{location}/versions/version-{layer}")
    return changes.where("change IS NOT NULL").select("path", "change")


def read_index(spark: SparkSession, location: str) -> DataFrame:
    """``(word, doc, tf)``: the current index. Files with the same name, without its folders, are one document."""
    files = _files_of(spark, location, latest_version(spark, location))
    layers = [r["layer"] for r in files.select("layer").distinct().collect()]
    terms = spark.createDataFrame([], f"{LAYER_SCHEMA}, layer INT")
    for layer in sorted(layers):
        held = spark.read.schema(LAYER_SCHEMA).parquet(f"{location}/layers/layer-{layer}")
        terms = terms.unionByName(held.withColumn("layer", F.lit(layer)))
    current = terms.join(_small(files.select("path", "layer")), ["path", "layer"], "left_semi")
    return current.groupBy("word", file_name("path").alias("doc")).agg(F.sum("tf").alias("tf"))
