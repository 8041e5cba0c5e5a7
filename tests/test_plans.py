"""Physical plans stay on the JVM, read only the columns they use, and never move an
unbounded input into one partition."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from linework.operators import ordering, parse
from linework.plans import access, code, corpus, numbers, pairs, roster, scores

LAZY_JOBS = [
    access.count_by_key,
    access.daily_visitors,
    access.approx_distinct_lines,
    code.extract_identifiers,
    code.identifier_index,
    corpus.tokenize,
    corpus.distinct_lines,
    corpus.term_frequency,
    corpus.posting_lists,
    corpus.document_frequency,
    corpus.approx_distinct_words,
    numbers.parse_ints,
    numbers.validate_number_lines,
    numbers.global_average,
    numbers.approx_value_quantiles,
    pairs.parse_first_pair,
    pairs.parse_last_pair,
    pairs.validate_first_pairs,
    pairs.validate_last_pairs,
    pairs.average_by_key,
    pairs.secondary_sort,
    pairs.secondary_sort_lexical,
    roster.scan_cells,
    roster.cell_snapshot,
    roster.select_complete_rows,
    roster.validate_roster_ages,
    scores.parse_scores,
    scores.validate_score_lines,
    scores.score_sheet,
    scores.rank_values,
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: f"{j.__module__.rsplit('.', 1)[-1]}.{j.__name__}")
def test_plan_shape(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Only bucket totals (at most 65,536 rows) and per-task partial aggregates (sketch
    # buffers, sums and counts: one row per task) may pass through a single partition.
    single = r"Exchange\s*\nInput \[\d+\]: \[([^\]]*)\]\nArguments: SinglePartition"
    for m in re.finditer(single, plan):
        assert re.search(r"_bucket|_btotal|buf#|MS\[|sum#|count#", m.group(1)), m.group(0)


def test_scans_prune_columns(spark, sf001):
    plan = _plan(numbers.parse_ints(spark, sf001))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "path" not in schema and "offset" not in schema


def test_family_filter_reaches_the_scan(spark, sf001):
    plan = _plan(roster.scan_cells(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(family,info\)", plan)


def test_counts_aggregate_before_the_shuffle(spark, sf001):
    plan = _plan(corpus.term_frequency(spark, sf001))
    assert plan.index("partial_count") > plan.index("Exchange")


def test_index_read_back_reduces_versions_before_grouping_by_word(spark, workdir):
    from linework.streaming import jobs

    # Made-up versions of three (word, doc) term frequencies over two micro-batches.
    rows = [("a", "d1", 1, 0), ("a", "d2", 2, 0), ("b", "d1", 1, 0), ("a", "d1", 3, 1)]
    versions = spark.createDataFrame(rows, "word string, doc string, tf bigint, batch_id int")
    versions.write.partitionBy("batch_id").parquet(f"{workdir}/index")
    index = jobs.read_inverted_index(spark, f"{workdir}/index")
    plan = _plan(index)
    assert re.search(r"hashpartitioning\(word#\d+, doc#\d+", plan)
    assert "partial_max_by" in plan
    assert sorted(map(tuple, index.collect())) == [("a", "d1:3;d2:2;"), ("b", "d1:1;")]


@pytest.mark.parametrize(
    "job",
    [pairs.parse_last_pair, pairs.validate_last_pairs, scores.parse_scores, scores.validate_score_lines],
    ids=lambda j: j.__name__,
)
def test_pair_parsers_use_no_lambdas(spark, sf001, job):
    # Higher-order functions run interpreted, row by row, outside generated code.
    assert "lambdafunction" not in _plan(job(spark, sf001)).lower()


@pytest.mark.parametrize("job", [pairs.secondary_sort, pairs.secondary_sort_lexical, scores.rank_values], ids=lambda j: j.__name__)
def test_positions_expand_stored_counts_once(spark, sf001, job):
    # The text was read when the counts were stored; only they are read after that.
    assert "Scan parquet" not in _plan(job(spark, sf001))


def test_report_by_first_reads_its_lines_once(spark, sf001):
    lines = pairs.line_table(spark, sf001, pairs.PAIRS)
    report = ordering.pair_report(parse.parse_first_pair(lines, keep=()), group="first")
    assert "Scan parquet" not in _plan(report)


def test_posting_texts_are_not_shuffled(spark, sf001):
    index = corpus.inverted_index_of(corpus.line_table(spark, sf001, corpus.CORPUS)).sortWithinPartitions("word")
    exchanges = re.findall(r"Arguments: (\w+partitioning)\(", _plan(index))
    assert sorted(exchanges) == ["hashpartitioning", "rangepartitioning"]
