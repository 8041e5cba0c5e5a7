"""Readers and writers: text trees, key-value text, overlap guard, cell versions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from linework import sources
from linework.sources import (
    check_no_overlap,
    put_cells,
    read_cell_table,
    read_documents,
    read_lines,
    replace_output,
    replace_table,
    snapshot,
    to_cells,
    write_kv_text,
)
from linework.sources.text_out import write_single_sorted_file
from linework.sources import read_numbered_text


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_read_text_tree(spark, workdir):
    _write(f"{workdir}/a/D1 copy+x é.txt", "x\n\ny\r\nz\rw")
    _write(f"{workdir}/b/c/D2.txt", "deep\n")
    _write(f"{workdir}/_hidden.txt", "no\n")
    _write(f"{workdir}/b/.dot.txt", "no\n")
    lines = sorted(r.line for r in read_lines(spark, workdir).collect())
    assert lines == ["", "deep", "w", "x", "y", "z"]
    docs = sorted(tuple(r) for r in read_documents(spark, workdir).collect())
    assert ("D1 copy+x é.txt", "w") in docs and ("D2.txt", "deep") in docs
    assert len(docs) == 6


def test_write_kv_text_refuses_existing_target(spark, workdir):
    df = spark.createDataFrame([("k", "v"), ("k", ""), ("k", None)], "k string, v string")
    out = f"{workdir}/out"
    write_kv_text(df, out, "k", "v")
    got = sorted(r.value for r in spark.read.text(out).collect())
    assert got == ["k", "k\t", "k\tv"]
    with pytest.raises(Exception):
        write_kv_text(df, out, "k", "v")


def test_replace_output_leaves_no_older_file(spark, workdir):
    out = f"{workdir}/out"
    spark.range(100).selectExpr("'old' AS value").repartition(9).write.text(out)
    df = spark.createDataFrame([("a", "1")], "k string, v string")
    replace_output(df, out, "k", "v")
    assert [r.value for r in spark.read.text(out).collect()] == ["a\t1"]


def test_overlap_guard():
    check_no_overlap("/data/out", ["/data/in"])
    for bad in ["/data/in", "/data/in/sub", "/data", "file:/data/in/"]:
        with pytest.raises(ValueError):
            check_no_overlap(bad, ["/data/in"])


def test_cell_versions(spark, workdir):
    table = f"{workdir}/cells"
    rows = spark.createDataFrame([("r1", "a", None), ("r2", "b", "")], "k string, p string, t string")
    put_cells(to_cells(rows, "k", "f", {"p": F.lit("old"), "t": F.lit("old")}, 1), table)
    put_cells(to_cells(rows, "k", "f", {"p": "p", "t": "t"}, 2), table)
    # An older version written later never wins.
    put_cells(to_cells(rows, "k", "f", {"p": F.lit("stale")}, 0), table)
    got = sorted(tuple(r) for r in snapshot(read_cell_table(spark, table)).collect())
    assert got == [
        ("r1", "f", "p", 2, "a"),
        ("r1", "f", "t", 1, "old"),
        ("r2", "f", "p", 2, "b"),
        ("r2", "f", "t", 2, ""),
    ]


def test_replace_table_drops_every_family(spark, workdir):
    table = f"{workdir}/cells"
    rows = spark.createDataFrame([("r1", "x")], "k string, v string")
    put_cells(to_cells(rows, "k", "old1", {"q": "v"}, 1), table)
    put_cells(to_cells(rows, "k", "old2", {"q": "v"}, 1), table)
    replace_table(to_cells(rows, "k", "new", {"q": "v"}, 1), table)
    assert [tuple(r) for r in snapshot(read_cell_table(spark, table)).collect()] == [
        ("r1", "new", "q", 1, "x")
    ]
    replace_table(to_cells(rows.where("false"), "k", "new", {"q": "v"}, 1), table)
    assert read_cell_table(spark, table).count() == 0
    with pytest.raises(ValueError):
        replace_table(to_cells(rows, "k", "new", {"q": "v"}, 1), table, inputs=[table])


def test_single_sorted_file(spark, workdir):
    out = f"{workdir}/one"
    df = spark.range(0, 3000).select((F.col("id") * 7919 % 3000).cast("string").alias("k"))
    write_single_sorted_file(df.repartition(7), out, "k", ["k"])
    files = [n for n in os.listdir(out) if n.startswith("part-")]
    assert len(files) == 1
    texts = [r.text for r in read_numbered_text(spark, out).orderBy("pos").collect()]
    assert texts == sorted(str(i) for i in range(3000))


def test_numbered_read_back_with_split_files(spark, workdir):
    out = f"{workdir}/big"
    df = spark.range(0, 60_000).select(F.format_string("line-%07d-padding-padding", "id").alias("k"))
    write_single_sorted_file(df.repartition(5), out, "k", ["k"])
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        numbered = read_numbered_text(spark, out)
        assert spark.read.text(out).rdd.getNumPartitions() > 10
        rows = numbered.orderBy("pos").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert [r.pos for r in rows] == list(range(1, 60_001))
    assert [r.text for r in rows] == [f"line-{i:07d}-padding-padding" for i in range(60_000)]


def test_numbered_read_back_packs_many_files(spark, workdir):
    out = f"{workdir}/many"
    df = spark.range(0, 20_000).select(F.format_string("%05d", "id").alias("k"))
    from linework.sources import write_sorted_lines

    write_sorted_lines(df, out, "k", ["k"], mode="error", parts=40)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_numbered_text(spark, out).orderBy("pos").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert [r.pos for r in rows] == list(range(1, 20_001))
    assert [r.text for r in rows] == [f"{i:05d}" for i in range(20_000)]


@pytest.mark.parametrize("rows", [1, 0])
def test_replacing_a_table_drops_all_families_under_dynamic_overwrite(spark, tmp_path, rows):
    # Made-up cells.
    schema = "row_key STRING, family STRING, qualifier STRING, ts BIGINT, value STRING"
    table = f"{tmp_path}/cells"
    old = spark.createDataFrame([("a", "info", "Age", 1, "5"), ("a", "other", "Age", 1, "6")], schema)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        sources.replace_table(old, table)
        sources.replace_table(old.where("family = 'info'").limit(rows), table)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert sources.read_cell_table(spark, table).count() == rows


@pytest.mark.parametrize("output", ["/data/in", "file:/data/in/", "file:///data//in/x", "/data/y/../in", "/data"])
def test_overlaps_are_found_however_a_path_is_written(spark, output):
    with pytest.raises(ValueError):
        sources.check_no_overlap(output, ["file:///data/in"])
    sources.check_no_overlap("/data/input", ["file:///data/in"])


def test_only_names_with_a_leading_mark_are_hidden(spark, workdir):
    seen = ["x._COPYING_", "lang=en/a b%20+.txt", "sub/y._COPYING_", "é.txt"]
    hidden = ["_a=b.txt", "_old=1/in.txt", ".h", "sub/_metadata", ".cache/z._COPYING_", "lang=en/_x/q.txt"]
    for name in seen + hidden:
        _write(f"{workdir}/{name}", f"{name}\r\nx\rlast")
    rows = read_documents(spark, workdir).collect()
    assert sorted(r["line"] for r in rows if r["line"] not in ("x", "last")) == sorted(seen)
    assert sorted({r["doc"] for r in rows}) == sorted(n.rsplit("/", 1)[-1] for n in seen)
    assert read_lines(spark, workdir).count() == 3 * len(seen)
