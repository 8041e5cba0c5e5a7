"""Small hand-made inputs run through the jobs end to end, from text files to text or
cell output, with the exact lines expected. All inputs here are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from linework.plans import access, code, corpus, numbers, pairs, roster, scores
from linework.sources import read_cell_table, snapshot


def _files(root: str, files: dict[str, str]) -> str:
    for name, text in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    return root


def _lines_in_order(folder: str) -> list[str]:
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith(("_", ".")):
            continue
        with open(os.path.join(folder, name), encoding="utf-8", newline="") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def test_word_count_text_files(spark, workdir):
    src = _files(f"{workdir}/in", {"a.txt": "to be\tor  not\n\nTo be, to be\n"})
    out = f"{workdir}/out"
    corpus.write_word_count(spark, src, out, fmt="text")
    assert _lines_in_order(out) == ["To\t1", "be\t2", "be,\t1", "not\t1", "or\t1", "to\t2"]
    with pytest.raises(Exception):
        corpus.write_word_count(spark, src, out, fmt="text")


def test_score_average_text_files(spark, workdir):
    src = _files(f"{workdir}/in", {"a.txt": "ann 80\nbob 70 ann 85\n\n李 -3 李 -4\nbad 8.5\n"})
    out, bad = f"{workdir}/out", f"{workdir}/bad"
    scores.write_score_average(spark, src, out, bad, fmt="text")
    assert _lines_in_order(out) == ["ann\t82", "bob\t70", "李\t-3"]
    assert [r.line for r in spark.read.parquet(bad).collect()] == ["bad 8.5"]
    # A rerun replaces the whole output.
    scores.write_score_average(spark, src, out, bad, fmt="text")
    assert _lines_in_order(out) == ["ann\t82", "bob\t70", "李\t-3"]


@pytest.mark.parametrize("line", ["ann", "ann 8.5", "ann 2147483648", "ann １２"])
def test_score_average_strict_mode_fails(spark, workdir, line):
    src = _files(f"{workdir}/in", {"a.txt": f"bob 1\n{line}\n"})
    with pytest.raises(PySparkException):
        scores.write_score_average(
            spark, src, f"{workdir}/out", f"{workdir}/bad", fmt="text", on_error="fail"
        )


def test_dedup_text_files(spark, workdir):
    src = _files(
        f"{workdir}/in",
        {
            "a.txt": "2020-1-3 10.0.0.5\n2020-1-3 10.0.0.5 \n\n",
            "b.txt": "2020-1-3 10.0.0.5\r\n2020-1-10 10.0.0.6\r\n",
        },
    )
    out = f"{workdir}/out"
    access.write_dedup(spark, src, out, fmt="text")
    assert _lines_in_order(out) == [
        "\t",
        "2020-1-10 10.0.0.6\t",
        "2020-1-3 10.0.0.5\t",
        "2020-1-3 10.0.0.5 \t",
    ]


def test_inverted_index_text_files(spark, workdir):
    src = _files(
        f"{workdir}/in",
        {
            "D0.txt": "hello spark\n",
            "D1.txt": "spark sql\n",
            "sub/D2.txt": "hello\nhello sql\n",
            "notes 1+x.txt": "a:b\n",
            "_hidden.txt": "hello\n",
        },
    )
    out = f"{workdir}/out"
    corpus.write_inverted_index(spark, src, out, fmt="text")
    assert _lines_in_order(out) == [
        "a:b\tnotes 1+x.txt:1;",
        "hello\tD0.txt:1;D2.txt:2;",
        "spark\tD0.txt:1;D1.txt:1;",
        "sql\tD1.txt:1;D2.txt:1;",
    ]


def test_ranked_sort_text_files(spark, workdir):
    src = _files(
        f"{workdir}/in",
        {"a.txt": "10\n-2\n\n9\n", "b.txt": "+9\n007\n2147483647\n-2147483648\n 5\n"},
    )
    out, bad = f"{workdir}/out", f"{workdir}/bad"
    ranked = numbers.write_ranked_sort(spark, src, out, bad, fmt="text")
    expected = ["-2147483648\t1", "-2\t2", "7\t3", "9\t4", "9\t5", "10\t6", "2147483647\t7"]
    assert _lines_in_order(out) == expected
    assert ranked.count() == 7
    assert [r.line for r in spark.read.parquet(bad).collect()] == [" 5"]


def test_pair_sort_text_files(spark, workdir):
    src = _files(
        f"{workdir}/in",
        {"one.txt": "20 9\n20 10\n3 -2\n", "two.txt": "3 -1\n1 1 20 100\n\n3\n"},
    )
    out, bad = f"{workdir}/out", f"{workdir}/bad"
    pairs.write_pair_sort(spark, src, out, bad, fmt="text")
    assert _lines_in_order(out) == ["3\t-1", "3\t-2", "20\t10", "20\t100", "20\t9"]
    assert [r.line for r in spark.read.parquet(bad).collect()] == ["3"]


@pytest.mark.parametrize(
    "group,expected",
    [
        ("pair", ["-----------------", "3\t0", "-----------------", "20\t9", "20\t9",
                  "-----------------", "20\t10"]),
        ("first", ["-----------------", "3\t0", "-----------------", "20\t9", "20\t9",
                   "20\t10"]),
    ],
)
def test_pair_report_text_files(spark, workdir, group, expected):
    src = _files(f"{workdir}/in", {"p.txt": "20 10\n20 9\n\n3\n20 9 junk\n3 x\n"})
    out, bad = f"{workdir}/out", f"{workdir}/bad"
    pairs.write_pair_report(spark, src, out, bad, group=group, fmt="text")
    assert _lines_in_order(out) == expected
    assert [r.line for r in spark.read.parquet(bad).collect()] == ["3 x"]


def test_identifier_count_text_files(spark, workdir):
    # Made-up source code.
    src = _files(f"{workdir}/in", {"A.java": "Map<Text,Long> m = new Map();\n//类Text 9X _Y a_B IO État\n"})
    table = f"{workdir}/table"
    code.write_identifier_count(spark, src, table, fmt="text")
    got = sorted(
        tuple(r) for r in snapshot(read_cell_table(spark, table))
        .select("row_key", "family", "qualifier", "value").collect()
    )
    assert got == [
        ("IO", "result", "connt", "1"),
        ("Long", "result", "connt", "1"),
        ("Map", "result", "connt", "2"),
        ("Text", "result", "connt", "2"),
    ]


ROSTER = [
    ("s1", "info", "Name", 1, "ann"), ("s1", "info", "Age", 1, "99"), ("s1", "info", "Age", 2, "20"),
    ("s2", "info", "NAME", 1, "bob"), ("s2", "info", "Age", 1, "23"), ("s2", "info", "Age", 3, None),
    ("s3", "info", "Age", 1, "50"),
    ("s4", "info", "Name", 1, "cy"), ("s4", "info", "age", 1, "60"),
    ("s5", "info", "Name", 1, ""), ("s5", "info", "Age", 1, "22"), ("s5", "info", "Age", 1, "22"),
    ("s6", "info", "Name", 1, "di"), ("s6", "other", "Age", 1, "70"),
    ("s7", "info", "name", 1, "ed"), ("s7", "info", "Age", 5, " 21"), ("s7", "info", "Age", 4, "30"),
]
CELLS = "row_key string, family string, qualifier string, ts bigint, value string"


def test_table_average_cells(spark, workdir):
    src = f"{workdir}/roster"
    spark.createDataFrame(ROSTER, CELLS).write.parquet(src)
    table, bad = f"{workdir}/table", f"{workdir}/bad"
    roster.write_table_average(spark, src, table, bad)
    got = [tuple(r) for r in snapshot(read_cell_table(spark, table))
           .select("row_key", "family", "qualifier", "value").collect()]
    assert got == [("student_avgage", "avg_age", "age", "21")]
    assert [tuple(r) for r in spark.read.parquet(bad).collect()] == [("s7", 5, " 21")]


def test_table_average_empty_result_replaces_table(spark, workdir):
    src = f"{workdir}/roster"
    spark.createDataFrame([("s3", "info", "Age", 1, "50")], CELLS).write.parquet(src)
    table, bad = f"{workdir}/table", f"{workdir}/bad"
    spark.createDataFrame([("old", "x", "y", 1, "v")], CELLS).write.partitionBy("family").parquet(table)
    roster.write_table_average(spark, src, table, bad)
    assert read_cell_table(spark, table).count() == 0


def test_table_average_strict_mode_fails(spark, workdir):
    src = f"{workdir}/roster"
    spark.createDataFrame([("s3", "info", "Age", 1, "x")], CELLS).write.parquet(src)
    with pytest.raises(PySparkException):
        roster.write_table_average(spark, src, f"{workdir}/t", f"{workdir}/b", on_error="fail")


def test_sorted_output_spans_several_files(spark, workdir):
    out = f"{workdir}/out"
    from linework.sources import write_sorted_lines, read_numbered_text

    df = spark.range(0, 5000).select(F.format_string("%06d", "id").alias("k"))
    write_sorted_lines(df, out, "k", ["k"], mode="error", parts=6)
    parts = [n for n in os.listdir(out) if n.startswith("part-")]
    assert len(parts) == 6
    rows = read_numbered_text(spark, out).orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1, 5001))
    assert [r.text for r in rows] == [f"{i:06d}" for i in range(5000)]
