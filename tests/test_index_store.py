"""The stored index that is refreshed file by file, and the comparison of two results."""

from __future__ import annotations

import os

import pytest

from linework.operators.compare import compare_results
from linework.plans.index_store import latest_version, read_index, refresh_index


def _files(spark, files: dict[str, str | None]):
    return spark.createDataFrame(list(files.items()), "path STRING, content STRING")


def _terms(spark, location) -> dict[tuple[str, str], int]:
    return {(r["word"], r["doc"]): r["tf"] for r in read_index(spark, location).collect()}


def test_refresh_indexes_only_what_changed(spark, workdir):
    location = f"{workdir}/index"
    refresh_index(_files(spark, {"a/x": "one two", "b/x": "two", "y": "old words", "_gone": "lost", "empty": None}), location)
    assert _terms(spark, location) == {
        ("one", "x"): 1, ("two", "x"): 2, ("old", "y"): 1, ("words", "y"): 1, ("lost", "_gone"): 1,
    }
    now = _files(spark, {"a/x": "one two", "b/x": "two", "y": "new\nwords words", "z": "two", "empty": None})
    changes = {r["path"]: r["change"] for r in refresh_index(now, location).collect()}
    assert changes == {"y": "changed", "z": "added", "_gone": "removed"}
    assert _terms(spark, location) == {
        ("one", "x"): 1, ("two", "x"): 2, ("new", "y"): 1, ("words", "y"): 2, ("two", "z"): 1,
    }
    indexed = spark.read.parquet(f"{location}/layers/layer-2").select("path").distinct().collect()
    assert {r["path"] for r in indexed} == {"y", "z"}
    assert refresh_index(now, location).count() == 0


def test_a_stopped_refresh_leaves_the_index_whole(spark, workdir):
    location = f"{workdir}/index"
    refresh_index(_files(spark, {"a": "one", "b": "two"}), location)
    later = _files(spark, {"a": "three", "b": "two"})
    refresh_index(later, location)
    os.remove(f"{location}/versions/version-2/_SUCCESS")  # as if the run had been stopped while it wrote
    assert latest_version(spark, location) == 1
    assert _terms(spark, location) == {("one", "a"): 1, ("two", "b"): 1}
    refresh_index(later, location)
    assert _terms(spark, location) == {("three", "a"): 1, ("two", "b"): 1}


def test_compared_results(spark):
    schema = "k STRING, `meta.n` BIGINT, t STRING"
    old = spark.createDataFrame([("same", 1, None), ("less", 2, "x"), ("gone", 3, "x"), (None, 4, "x")], schema)
    new = spark.createDataFrame([("same", 1, None), ("less", 2, None), ("new", 3, "x"), (None, 5, "x")], schema)
    found = {r["k"]: (r["change"], r["before"] and tuple(r["before"]), r["after"] and tuple(r["after"])) for r in compare_results(old, new, ["k"]).collect()}
    assert found == {
        "less": ("changed", (2, "x"), (2, None)),
        "gone": ("removed", (3, "x"), None),
        "new": ("added", None, (3, "x")),
        None: ("changed", (4, "x"), (5, "x")),
    }
    assert compare_results(old, old.select("t", "k", "`meta.n`"), ["k"]).count() == 0
    with pytest.raises(Exception, match="occurs twice"):
        compare_results(old.union(old.limit(1)), new, ["k"]).collect()
    with pytest.raises(ValueError, match="different columns"):
        compare_results(old, new.drop("t"), ["k"])
