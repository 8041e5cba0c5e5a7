"""Rare inputs: odd page layouts, closed branches of a mixture, texts all alike, letters of late code points."""

from __future__ import annotations

import pytest

from linework.llm import html_text, language_id, mixing, quality_rules

ARTICLE = "<article><p>" + "The river rose again after the storm and the mill stood in water. " * 5 + "</p></article>"


@pytest.mark.parametrize(
    "name",
    "comment-section user-comments ad-banner ad-box related-links sidebar-left site-nav cookie-message".split(),
)
def test_parts_named_by_a_word_are_left_out(name):
    page = html_text.read_page(f"<body><div class='{name}'><p>Not part of it.</p></div>{ARTICLE}</body>")
    assert "Not part" not in "\n".join(page.blocks) and "river" in html_text.main_text(page, None)


def test_wrappers_and_deep_pages_keep_their_article():
    for before in ("<div class='content-sidebar-wrap'>", "<div class='has-sidebar'>", "<font>" * 70, "<div>" * 3000, "</b>" * 8000):
        assert "river" in html_text.main_text(html_text.read_page(f"<body>{before}{ARTICLE}"), None)


def test_a_teaser_at_the_hosts_path_does_not_stand_for_the_page():
    usual = html_text.read_page("<body><div class='post'><p>" + "Long text. " * 40 + "</p></div></body>")
    path = html_text.best_container(usual).path
    other = html_text.read_page(f"<body><div class='post'><p>Short teaser.</p></div><main>{ARTICLE}</main></body>")
    assert "river" in html_text.main_text(other, path)


def test_no_budget_is_lost_below_a_weight_of_zero(spark):
    leaves = spark.createDataFrame([("a", "x", 900), ("a", "y", 10), ("b", "z", 900)], "level0 STRING, level1 STRING, tokens BIGINT")
    budgets = mixing.leaf_budgets(leaves, 2, {("a", "x"): 0.0}, 0.5, 1).collect()
    granted = {r["level1"]: r["granted"] for r in budgets}
    assert granted["x"] == 0 and granted["y"] == pytest.approx(10) and granted["z"] == pytest.approx(895)


def test_quality_of_texts_that_are_all_alike(spark):
    rows = [(i, "same text") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i, _ in rows], "doc_id BIGINT, quality INT")
    model = quality_rules.fit_quality(docs, labels)
    scores = {round(r["score"], 6) for r in quality_rules.score_quality(docs, model).collect()}
    assert scores == {0.75}
    assert {r["score"] for r in quality_rules.score_quality(docs, quality_rules.fit_quality(docs, labels.limit(0))).collect()} == {0.5}


def test_letters_of_every_plane_count():
    assert language_id.TextVectors()("\U00032000\U00031350") is not None
    assert language_id.TextVectors()("12 \U0001f600") is None
