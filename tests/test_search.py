"""Word searches, document keywords and daily visitors on small made-up tables."""

from __future__ import annotations

import datetime
import math

from linework.plans import access, search

# Made-up documents.
LINES = [("a", "red fox"), ("a", "red"), ("b", "red dog fox fox"), ("c", "blue"), ("c", None), ("d", " ")]


def _index(spark):
    return search.stored_index(spark.createDataFrame(LINES, "doc string, line string"))


def test_search_needs_every_word_in_any_order(spark):
    queries = ["fox red", "red  red fox", "red blue", "blue", " ", None]
    searches = spark.createDataFrame([(q,) for q in queries], "query string")
    found = search.search(_index(spark), searches).orderBy("query", "rank").collect()
    assert [tuple(r) for r in found] == [
        ("blue", 1, "c", 1),
        ("fox red", 1, "a", 3),
        ("fox red", 2, "b", 3),
        ("red  red fox", 1, "a", 3),
        ("red  red fox", 2, "b", 3),
    ]
    assert search.search(_index(spark), searches, count=1).count() == 3


def test_keywords_weigh_rarity(spark):
    found = {(r.doc, r["rank"]): (r.word, r.tf, r.weight) for r in search.keywords(_index(spark)).collect()}
    # Three documents hold words: log(3) = 1.0986, log(3 / 2) = 0.4055.
    rare, common = math.log(3), math.log(3 / 2)
    assert found == {
        ("a", 1): ("red", 2, round(2 * common, 6)),
        ("a", 2): ("fox", 1, round(common, 6)),
        ("b", 1): ("dog", 1, round(rare, 6)),
        ("b", 2): ("fox", 2, round(2 * common, 6)),
        ("b", 3): ("red", 1, round(common, 6)),
        ("c", 1): ("blue", 1, round(rare, 6)),
    }


def test_visitors_count_once_whatever_the_spelling(spark):
    lines = [
        "2026-3-7 10.0.0.1",
        "2026-03-07\t10.0.0.1 extra",
        "2026-3-8 10.0.0.1",
        "2026-3-8 10.0.0.2",
        "2026-2-30 10.0.0.3",
        "0000-01-01 10.0.0.4",
        "2026-3-8T01 10.0.0.5",
        "2026-3-9",
        "",
        None,
    ]
    table = spark.createDataFrame([(x,) for x in lines * 2], "line string")
    found = sorted(tuple(r) for r in access.visitors_by_day(table).collect())
    assert found == [(datetime.date(2026, 3, 7), 1, 1), (datetime.date(2026, 3, 8), 2, 1)]
