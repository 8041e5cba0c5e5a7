"""Phrase searches, similar documents and spelling corrections on small made-up tables."""

from __future__ import annotations

import math
import random
from collections import Counter

from linework.plans import search, similarity, spelling


def _most_similar(texts: dict[str, str], count: int) -> list[tuple]:
    """Every pair of documents compared."""
    counts = {d: Counter(t.split()) for d, t in texts.items() if t.split()}
    spread = Counter(w for c in counts.values() for w in c)
    weights = {d: {w: n * math.log(len(counts) / spread[w]) for w, n in c.items()} for d, c in counts.items()}
    length = {d: math.sqrt(sum(x * x for x in w.values())) for d, w in weights.items()}
    rows = []
    for d, own in weights.items():
        scores = []
        for other, words in weights.items():
            product = sum(x * words.get(w, 0.0) for w, x in own.items())
            if other != d and product > 0:
                scores.append((-round(product / length[d] / length[other], 6), other))
        rows += [(d, i, other, -score) for i, (score, other) in enumerate(sorted(scores)[:count], 1) if score < 0]
    return sorted(rows)


def test_similar_documents_equal_a_comparison_of_all(spark, monkeypatch):
    monkeypatch.setattr(similarity, "RARE", 8)
    # Made-up documents: a common vocabulary, and themes that few of them share.
    draw = random.Random(5)
    texts = {f"d{i}": " ".join(["all"] + draw.choices("abcdefgh", k=6) + [f"t{i % 12}"] * 4) for i in range(70)}
    texts |= {"copy": texts["d3"], "lone": "all nothing", "plain": "all", "empty": " "}
    docs = spark.createDataFrame(list(texts.items()), "doc string, line string")
    index = search.stored_index(docs)
    # Common words are left out of some documents' search.
    assert similarity._reach(similarity.word_weights(index), 3).where("rest > 0").count() > 0
    assert sorted(tuple(r) for r in similarity.most_similar(index, 3).collect()) == _most_similar(texts, 3)
    assert similarity.most_similar(search.stored_index(docs.limit(0))).count() == 0


def test_documents_compared_in_blocks_equal_a_comparison_of_all(spark, monkeypatch):
    # Every document is compared in small blocks, and no pair of documents is shuffled.
    monkeypatch.setattr(similarity, "SHARED", 0)
    monkeypatch.setattr(similarity, "BLOCK_DOCUMENTS", 15)
    # Made-up documents: common and rare words, copies whose names decide, and empty ones.
    draw = random.Random(9)
    texts = {f"d{i}": " ".join(["all"] + draw.choices("abcdefgh", k=6) + [f"t{i % 12}", f"r{i % 30}", f"o{i}"]) for i in range(70)}
    texts |= {f"{c}opy": texts["d3"] for c in "cüz😀"} | {"lone": "all nothing", "plain": "all", "empty": " "}
    index = search.stored_index(spark.createDataFrame(list(texts.items()), "doc string, line string"))
    found = similarity.most_similar(index, 3)
    assert sorted(tuple(r) for r in found.collect()) == _most_similar(texts, 3)
    assert "CartesianProduct" in found._jdf.queryExecution().executedPlan().toString()


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, above[j] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_corrections_equal_a_comparison_of_all(spark):
    # Made-up words of every length around the limits, each with misspelt forms.
    draw = random.Random(7)
    letters = "abé😀"
    counts = {"".join(draw.choices(letters, k=k)): draw.randint(2, 4) for k in [*range(1, 20), 60] for _ in range(4)}
    for word in list(counts):
        for edits in (1, 2, 3):
            changed = list(word)
            for _ in range(edits):
                place = draw.randrange(len(changed) + 1)
                changed[place : place + draw.randint(0, 1)] = draw.choices(letters, k=draw.randint(0, 1))
            counts.setdefault("".join(changed), 1)
    counts.pop("", None)

    expected = set()
    for word in (w for w, n in counts.items() if n == 1 and len(w) >= 3):
        found = [(_edits(word, w), -n, w.encode()) for w, n in counts.items() if n > 1]
        edits, n, best = min(found)
        if edits <= (1 if len(word) < 6 else 2):
            expected.add((word, best.decode(), edits, -n))
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(r) for r in spelling.corrections(table).collect()} == expected
    assert len(expected) > 50
    assert spelling.corrections(table.limit(0)).count() == 0
