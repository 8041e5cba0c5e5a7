"""Scratch locations of a local session that has no checkpoint folder configured."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

SCRIPT = """
from pyspark.sql import SparkSession
from linework.session import checkpoint_root, scratch_path
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
root = checkpoint_root(spark)
assert checkpoint_root(spark) == root
assert scratch_path(spark, "x").startswith(root + "/")
spark.range(3).write.parquet(scratch_path(spark, "y"))
print("ok")
"""


def test_checkpoint_root_without_a_setting():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, SPARK_CONF_DIR=tempfile.mkdtemp(prefix="linework-no-conf-"))
    env["PYTHONPATH"] = os.pathsep.join(filter(None, [repo, env.get("PYTHONPATH")]))
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True, timeout=300
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert done.stdout.strip().endswith("ok")
