"""Page text and nearest neighbours, on small made-up tables."""

from __future__ import annotations

import numpy as np

from linework.llm import html_text, neighbours

ARTICLE = "<p>First&nbsp;&amp; <b>bold</b>\n text of some length, long enough.<p>Second<br>part of it, with <a href='/x'>a link</a>.</p>"
EXPECTED = "First & bold text of some length, long enough.\nSecond part of it, with a link."


def _page(body: str) -> str:
    return f"<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><a href='/'>Home</a></nav>{body}<footer>End</footer></body></html>"


def test_wrappers_and_headings_keep_their_text():
    # Made-up pages.
    def text(body: str) -> str:
        return html_text.main_text(html_text.read_page(_page(body)), None)

    side = "<div class='sidebar'>Other texts</div>"
    wrapped = {
        "part of a name": f"<div class='content-sidebar-wrap'><main>{ARTICLE}</main>{side}</div>",
        "state of the page": f"<div class='page has-sidebar'><div class='post'>{ARTICLE}</div>{side}</div>",
        "form around the page": f"<form id='aspnetForm'><div class='post'>{ARTICLE}</div>{side}</form>",
        "form around an article": f"<form><article>{ARTICLE}</article>{side}</form>",
        "whole name around main": f"<div class='sidebar'><main>{ARTICLE}</main></div><p>{'Terms of use. ' * 10}</p>",
        "whole name around an article": f"<div class='widget'><article>{ARTICLE}</article></div><p>{'Terms of use. ' * 10}</p>",
        "whole name around most text": f"<div class='widget'><div>{ARTICLE}</div></div>{side}",
        "header left open": f"<header><div>{ARTICLE}</div>",
    }
    assert {k: text(v) for k, v in wrapped.items()} == dict.fromkeys(wrapped, EXPECTED)
    headed = f"<article><h2 id='related-work'>Related work</h2><section id='comments'><h2 id='search'>Search</h2>{ARTICLE}</section></article>"
    assert text(headed) == f"Related work\nSearch\n{EXPECTED}"
    # A discussion stays out, however long, and so do teasers in a list of related pages.
    talk = f"<div class='comments'><article>{'I see it otherwise. ' * 20}</article></div>"
    assert text(f"<div class='post'>{ARTICLE}{talk}</div>") == EXPECTED
    assert text(f"<form><div class='post'>{ARTICLE}<div class='related'><article>More</article></div></div></form>") == EXPECTED


def test_articles_made_of_links_are_found(spark):
    # Made-up pages: most or all of their text is linked.
    def entries(page: int, note: str) -> list[str]:
        return [f"<a href='/{i}'>Entry {i} of list {page} with a long title</a>{note}" for i in range(12)]

    def lines(page: int, note: str) -> str:
        return "\n".join(f"Entry {i} of list {page} with a long title{note}" for i in range(12))

    date, empty = "<div class='date'>1 May</div>", "<div class='gap'></div>"
    shapes = {"a": ("article", " (book)"), "b": ("div class='refs'", " (book)"), "c": ("div class='terms'", "")}
    rows, expected = [], {}
    for host, (tag, note) in shapes.items():
        for page in range(3):
            listed = "".join(f"<p>{e}</p>" for e in entries(page, note))
            rows.append((f"{host}{page}", f"https://{host}.example/{page}", _page(f"{empty}{date}<{tag}>{listed}</{tag.split()[0]}>")))
            expected[f"{host}{page}"] = lines(page, note)
    table = spark.createDataFrame(rows, "page_id STRING, url STRING, html STRING")
    assert {r.page_id: r.text for r in html_text.extract_text(table).collect()} == expected
    # Links beside an article do not bring in what surrounds it.
    around = f"<div class='page'><div class='post'>{ARTICLE * 4}</div><div class='list'>{''.join(entries(0, ''))}</div></div>"
    assert html_text.main_text(html_text.read_page(_page(around)), None) == "\n".join([EXPECTED] * 4)


def _exact(vectors: dict[int, np.ndarray], query: int, count: int) -> list[int]:
    q = vectors[query]
    scores = {i: float(v @ q / np.sqrt(v @ v) / np.sqrt(q @ q)) for i, v in vectors.items() if i != query}
    return sorted(scores, key=lambda i: (-round(scores[i], 12), i))[:count]


def test_neighbours_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 16))
    vectors = {i: centres[i % 12] + 0.6 * rng.standard_normal(16) for i in range(1500)}
    for i in range(1500, 1600):  # a hundred equal vectors
        vectors[i] = vectors[50]
    odd = [(2000, None), (2050, [0.0] * 16), (2100, [1.0] * 15 + [None]), (2150, [float("nan")] * 16), (2200, [1.0]), (2250, [])]
    rows = [(i, v.tolist()) for i, v in vectors.items()] + odd
    table = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    found: dict[int, list[int]] = {}
    for r in neighbours.nearest(table, "vec_id % 50 = 0").orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert set(found) == set(range(0, 1600, 50))
    hits = sum(len(set(ids) & set(_exact(vectors, q, 5))) for q, ids in found.items())
    assert hits >= 0.9 * 5 * len(found)
    assert found[50] == [1500, 1501, 1502, 1503, 1504] and found[1550] == [50, 1500, 1501, 1502, 1503]


def test_few_vectors_are_all_neighbours(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.0, 1.0])], "vec_id BIGINT, embedding ARRAY<FLOAT>")
    found = [(r.rank, r.vec_id) for r in neighbours.nearest(table, "vec_id = 0").orderBy("rank").collect()]
    assert found == [(1, 1), (2, 2)]
    assert neighbours.nearest(table.where("false"), "vec_id = 0").count() == 0
