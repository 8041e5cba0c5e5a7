"""Streaming jobs fed in several micro-batches, stopped and restarted from their
checkpoints, end with the same result as the batch SQL over the whole table."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from linework.plans import access, code, corpus, roster, scores
from linework.sources.lines import LINE_TABLE_SCHEMA
from linework.streaming import jobs
from tests.compare import assert_same
from tests.conftest import duck_for

PARTS = 6


def _stage(tables_dir: str, name: str, folder: str, upto: int) -> None:
    """Write shuffled slices of a table as separate files, slices [0, upto) only."""
    table = pq.read_table(f"{tables_dir}/{name}.parquet")
    order = table.to_pandas().sample(frac=1.0, random_state=7).index.to_numpy()
    shuffled = table.take(order)
    step = -(-shuffled.num_rows // PARTS)
    os.makedirs(folder, exist_ok=True)
    for i in range(upto):
        pq.write_table(shuffled.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")


def _run_twice(spark, tables_dir, name, workdir, start, schema=LINE_TABLE_SCHEMA):
    source = f"{workdir}/src"
    _stage(tables_dir, name, source, PARTS // 2)
    for _ in range(2):
        stream = jobs.read_stream(spark, source, schema, files_per_batch=1)
        queries = start(stream)
        for q in queries if isinstance(queries, list) else [queries]:
            q.awaitTermination()
        _stage(tables_dir, name, source, PARTS)


@pytest.fixture(autouse=True)
def _rocksdb(spark):
    jobs.use_rocksdb_state(spark)


def test_word_count_stream_restarts(spark, sf001, workdir):
    out, ck = f"{workdir}/out", f"{workdir}/ck"
    _run_twice(spark, sf001, "corpus_lines", workdir,
               lambda s: jobs.start_word_count(s, out, ck, available_now=True))
    assert_same(jobs.read_word_count(spark, out), duck_for(sf001), corpus.WORD_COUNT_SQL)
    batches = [n for n in os.listdir(out) if n.startswith("batch_id=") and n != "batch_id=-1"]
    assert len(batches) == PARTS


def test_score_average_stream_restarts(spark, odd, workdir):
    out, bad, ck = f"{workdir}/out", f"{workdir}/bad", f"{workdir}/ck"
    _run_twice(spark, odd, "score_lines", workdir,
               lambda s: jobs.start_score_average(s, out, bad, ck, available_now=True))
    assert_same(jobs.read_score_average(spark, out), duck_for(odd), scores.SCORE_AVERAGE_SQL)
    assert_same(spark.read.parquet(bad), duck_for(odd), scores.VALIDATE_SCORE_LINES_SQL)


def test_dedup_stream_appends_each_line_once(spark, sf001, workdir):
    out, ck = f"{workdir}/out", f"{workdir}/ck"
    _run_twice(spark, sf001, "access_lines", workdir,
               lambda s: jobs.start_dedup(s, out, ck, available_now=True))
    assert_same(jobs.read_dedup(spark, out), duck_for(sf001), access.DEDUP_SQL)


def test_inverted_index_stream_restarts(spark, odd, workdir):
    out, ck = f"{workdir}/out", f"{workdir}/ck"
    _run_twice(spark, odd, "corpus_lines", workdir,
               lambda s: jobs.start_inverted_index(s, out, ck, available_now=True))
    assert_same(jobs.read_inverted_index(spark, out), duck_for(odd), corpus.INVERTED_INDEX_SQL)


def test_identifier_count_stream_restarts(spark, sf001, workdir):
    table, ck = f"{workdir}/table", f"{workdir}/ck"
    _run_twice(spark, sf001, "code_lines", workdir,
               lambda s: jobs.start_identifier_count(s, table, ck, available_now=True))
    assert_same(jobs.read_identifier_count(spark, table), duck_for(sf001),
                code.IDENTIFIER_COUNT_SQL)


def test_table_average_stream_restarts(spark, odd, workdir):
    table, totals, ck = f"{workdir}/table", f"{workdir}/totals", f"{workdir}/ck"
    _run_twice(spark, odd, "roster_cells", workdir,
               lambda s: jobs.start_table_average(s, table, totals, ck, available_now=True),
               schema=jobs.CELL_STREAM_SCHEMA)
    assert_same(jobs.read_table_average(spark, table), duck_for(odd), roster.TABLE_AVERAGE_SQL)


CELLS = "row_key string, family string, qualifier string, ts bigint, value string"


def test_table_average_stream_removes_and_rewrites_cell(spark, workdir):
    # Made-up cell writes, arriving out of version order.
    source, table, totals, ck = (f"{workdir}/{n}" for n in ("src", "table", "totals", "ck"))
    steps = [
        [("s1", "info", "Age", 5, "40")],                       # no name yet: no cell
        [("s1", "info", "NAME", 1, "ann")],                     # qualifies: 40
        [("s2", "info", "name", 1, "bo"), ("s2", "info", "Age", 1, "21")],  # (40+21)/2
        [("s1", "info", "Age", 3, "99")],                       # older version: no change
        [("s1", "info", "Age", 6, "x"), ("s2", "info", "Age", 2, "bad")],   # none qualifies
    ]
    expected = [[], ["40"], ["30"], ["30"], []]
    for i, (rows, want) in enumerate(zip(steps, expected)):
        spark.createDataFrame(rows, CELLS).coalesce(1).write.parquet(f"{source}/step={i}")
        stream = spark.readStream.schema(jobs.CELL_STREAM_SCHEMA).option(
            "recursiveFileLookup", "true").parquet(source)
        jobs.start_table_average(stream, table, totals, ck, available_now=True).awaitTermination()
        got = [r.value for r in jobs.read_table_average(spark, table).collect()] if os.path.exists(table) else []
        assert got == want, f"step {i}"
    running = {r.batch_id: (r.total, r.n) for r in spark.read.parquet(totals).collect()}
    assert running == {0: (0, 0), 1: (40, 1), 2: (61, 2), 3: (61, 2), 4: (0, 0)}


def test_table_average_keeps_many_students_in_few_states(spark, workdir, monkeypatch):
    monkeypatch.setattr(jobs, "_STUDENT_GROUPS", 4)
    source, table, totals, ck = (f"{workdir}/{n}" for n in ("src", "table", "totals", "ck"))
    # Made-up students; half of them get a newer age in a second run, and one has no key.
    first = [(k, "info", q, 1, v) for i in range(60) for k in [f"s{i}" if i else None] for q, v in [("name", "x"), ("Age", str(i))]]
    second = [(k, "info", "Age", 2, "100") for k in [None, *(f"s{i}" for i in range(1, 30))]]
    for i, (rows, want) in enumerate([(first, 29), (second, (30 * 100 + sum(range(30, 60))) // 60)]):
        spark.createDataFrame(rows, CELLS).write.mode("append").parquet(source)
        stream = jobs.read_stream(spark, source, jobs.CELL_STREAM_SCHEMA)
        query = jobs.start_table_average(stream, table, totals, ck, available_now=True)
        query.awaitTermination()
        assert [r.value for r in jobs.read_table_average(spark, table).collect()] == [str(want)], i
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 4


def test_readers_work_before_the_first_batch(spark, workdir):
    source = f"{workdir}/src"
    os.makedirs(source)
    stream = jobs.read_stream(spark, source)
    out, ck = f"{workdir}/out", f"{workdir}/ck"
    jobs.start_word_count(stream, out, ck, available_now=True).awaitTermination()
    assert jobs.read_word_count(spark, out).count() == 0
    jobs.start_dedup(stream, f"{workdir}/d", f"{workdir}/dck", available_now=True).awaitTermination()
    assert jobs.read_dedup(spark, f"{workdir}/d").count() == 0


def test_output_without_its_checkpoint_is_refused(spark, sf001, workdir):
    source = f"{workdir}/src"
    _stage(sf001, "corpus_lines", source, 2)
    out = f"{workdir}/out"
    stream = jobs.read_stream(spark, source)
    jobs.start_word_count(stream, out, f"{workdir}/ck1", available_now=True).awaitTermination()
    with pytest.raises(ValueError):
        jobs.start_word_count(stream, out, f"{workdir}/ck2", available_now=True)


def test_every_job_refuses_an_output_without_its_checkpoint(spark, workdir):
    # Made-up lines that mean something to each job.
    source = f"{workdir}/src"
    spark.createDataFrame([(1, "A.java", 0, "Foo 5"), (2, "A.java", 6, "Foo")], LINE_TABLE_SCHEMA).write.parquet(source)
    stream = jobs.read_stream(spark, source)
    for start in (jobs.start_dedup, jobs.start_identifier_count, jobs.start_inverted_index):
        out = f"{workdir}/{start.__name__}"
        start(stream, out, f"{out}-ck", available_now=True).awaitTermination()
        with pytest.raises(ValueError):
            start(stream, out, f"{out}-new", available_now=True)
    scores, bad, ck = (f"{workdir}/{n}" for n in ("scores", "bad", "scores-ck"))
    for query in jobs.start_score_average(stream, scores, bad, ck, available_now=True):
        query.awaitTermination()
    with pytest.raises(ValueError):
        jobs.start_score_average(stream, f"{workdir}/other", bad, f"{workdir}/new", available_now=True)


@pytest.mark.parametrize("files", [1, 3])
def test_a_table_in_a_folder_streams_like_a_single_file(spark, sf001, workdir, files):
    for name in ("corpus_lines", "access_lines"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(files).write.parquet(f"{workdir}/{name}.parquet")
    words = {tuple(r) for r in jobs.word_count_stream(spark, workdir).collect()}
    assert words and words == {tuple(r) for r in jobs.word_count_stream(spark, sf001).collect()}
    assert jobs.dedup_stream(spark, workdir).count() == jobs.dedup_stream(spark, sf001).count()




def test_compaction_leaves_readers_results_unchanged(spark, workdir):
    # Made-up running counts of three batches, then a fourth that arrives later.
    out = f"{workdir}/out"

    def add(batch, rows):
        spark.createDataFrame(rows, "word string, n bigint").write.parquet(f"{out}/batch_id={batch}")

    def counts(snapshot=None):
        return sorted(tuple(r) for r in jobs.read_word_count(spark, out, snapshot).collect())

    add(0, [("a", 1), ("b", 1)])
    add(1, [("a", 2)])
    add(2, [("a", 3), ("c", 1)])
    before = counts()
    first, second = f"{workdir}/first", f"{workdir}/second"
    assert counts(first) == before  # not written yet: all batches are read
    jobs.compact(spark, out, first, ["word"], through=1)
    assert sorted(tuple(r) for r in spark.read.parquet(first).select("word", "n", "batch_id").collect()) == [("a", 2, 1), ("b", 1, 0)]
    assert counts(first) == before == [("a", 3), ("b", 1), ("c", 1)]
    jobs.compact(spark, out, second, ["word"], earlier=first)
    assert counts(second) == before
    add(3, [("b", 5)])
    assert counts(second) == counts() == [("a", 3), ("b", 5), ("c", 1)]
    with pytest.raises(Exception, match="exist"):
        jobs.compact(spark, out, second, ["word"])
