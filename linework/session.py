"""Where jobs keep intermediate and scratch output.

A job that must write and read back (a sorted text file, a replaced cell table, a
stream checkpoint) does so under the session's ``spark.checkpoint.dir``, which on a
cluster names a folder every executor can reach. Only a local-mode session with no
such setting gets a private temporary folder, created once per session.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_SCRATCH_FOLDER = "linework-scratch"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for local sessions only."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; on a cluster it must name a folder "
            "that every executor can read and write"
        )
    # A core setting cannot be changed on a running session; the context's checkpoint
    # folder can, and later calls find it there.
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="linework-checkpoints-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing location under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{_SCRATCH_FOLDER}/{label}-{uuid.uuid4().hex}"


def output_partitions(spark: SparkSession) -> int:
    """Number of partitions for range-partitioned, sorted output."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system its URI names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder, on whatever file system its URI names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """The names in the folder ``path``, on whatever file system its URI names; none if it does not exist."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []


def encoded_path(spark: SparkSession, path: str) -> str:
    """``path`` without scheme and host, percent-encoded as in the paths that Spark reports of files."""
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(full_path(spark, path)).toUri().getRawPath().rstrip("/")


def files_ending_in(spark: SparkSession, folder: str, ending: str) -> list[str]:
    """Paths, below ``folder``, of the files at any depth whose name ends in ``ending``.

    Each level of folders is listed on the file system's side; only matches come back.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(full_path(spark, folder))
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root) or not fs.getFileStatus(root).isDirectory():
        return []
    base = root.toUri().getPath().rstrip("/")
    level, found = re.sub(r"([\\{}\[\]*?])", r"\\\1", root.toString().rstrip("/")), []
    while len(fs.globStatus(jvm.org.apache.hadoop.fs.Path(level + "/*")) or []):
        matches = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{level}/*{ending}")) or []
        found += [m.getPath().toUri().getPath()[len(base) + 1 :] for m in matches if m.isFile()]
        level += "/*"
    return found


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme and host, as the session's file systems resolve it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toString()
