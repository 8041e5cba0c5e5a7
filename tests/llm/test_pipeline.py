"""The corpus pipeline over a folder of made-up documents with further columns."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = "stone river paper cloud green seven market winter letter garden silver window".split()


def _text(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice("abcdefgh") for _ in range(words))


def test_stages_keep_columns_and_drop_copies(spark, workdir):
    rows = [(i, _text(i)) for i in range(60)]
    rows += [(100 + i, _text(1)) for i in range(20)]  # exact copies
    rows += [(200 + i, _text(2) + f" end{i}") for i in range(20)]  # near copies
    rows += [(300, None), (301, ""), (302, "12 34"), (303, "first" + " " * 1_200_000 + "last"), (5, _text(5)), (5, _text(5))]
    names = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, mix STRING, text_hash INT, row STRING, `meta.url` STRING"
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 2}", len(t or ""), "m", i, "r", "u") for i, t in rows], names)
    docs.write.parquet(f"{workdir}/documents.parquet")
    kept = spark.read.parquet(f"{workdir}/documents.parquet")
    ids = []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, kept, workdir).write.parquet(f"{workdir}/stage-{i}")
        kept = spark.read.parquet(f"{workdir}/stage-{i}")
        assert kept.columns == docs.columns
        found = kept.collect()
        assert all(r["row"] == "r" and r["mix"] == "m" and r["meta.url"] == "u" and r["text_hash"] == r["doc_id"] for r in found)
        ids.append(sorted(r["doc_id"] for r in found))
    assert ids[0] == sorted(i for i, _ in rows if i not in (300, 301, 302))
    assert ids[1] == [*range(60), *range(200, 220), 303]
    assert ids[2] == [*range(60), 303]
    assert 0 < len(ids[3]) < len(ids[2]) and set(ids[3]) <= set(ids[2])
    packed = corpus_pipeline.run(spark, workdir).collect()
    assert {r["doc_id"] for r in packed} == set(ids[3])
    for doc_id in ids[3]:
        pieces = sorted((r["start"], r["length"], r["doc_tokens"]) for r in packed if r["doc_id"] == doc_id)
        assert [start for start, *_ in pieces] == [sum(n for _, n, _ in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n, _ in pieces) == pieces[0][2]
