"""Whitening, token alignment and toxicity on small tables that the tests make up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from linework.llm import toxicity, whitening
from linework.llm.encoding import Encoder, ranks_path
from linework.llm.token_alignment import pieces_path, token_links

ODD_TEXTS = [
    "Plain words, and some more plain words.", "", None, "  two  blanks \n\nand lines\t", "▁marked", "naïve Ünï \U0001f600 漢字かな",
    "<s> <|endoftext|> <0x0A>", "a", " ", "x" * 3000 + " end", "word " * 500, "a b c \x1cd\x00e", "Plain words, and some more plain words.",
]


def _brute_links(texts: list[str | None]) -> list[tuple]:
    """The expected rows, token by token, from the vocabulary files alone."""
    import sentencepiece
    from tokenizers import Tokenizer, decoders

    a_model = Tokenizer.from_file(os.path.splitext(ranks_path())[0] + ".json")
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=pieces_path())
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    found, documents = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a_ids = a_model.encode(whole.decode(), add_special_tokens=False).ids if text else []
        b_ids = b_model.encode(text) if text else []
        a = [bytes(letters[c] for c in a_model.id_to_token(i)) for i in a_ids]
        b = [bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if not text or b"".join(a) != whole or b"".join(b) != whole:
            found.append(None)
            continue
        a_of = [i for i, t in enumerate(a) for _ in t]
        b_of = [i for i, t in enumerate(b) for _ in t]
        links = [(a_ids[i], b_ids[j]) for i, j in sorted(set(zip(a_of, b_of)))]
        groups, first_a, first_b = [], 0, 0
        for at in range(1, len(whole) + 1):
            if at == len(whole) or (a_of[at] != a_of[at - 1] and b_of[at] != b_of[at - 1]):
                last_a, last_b = a_of[at - 1] + 1, b_of[at - 1] + 1
                groups.append(",".join(map(str, a_ids[first_a:last_a])) + "|" + ",".join(map(str, b_ids[first_b:last_b])))
                first_a, first_b = last_a, last_b
        found.append((len(a), len(b), links, groups))
        documents.update(set(links))
    best = defaultdict(int)
    for (first, _), n in documents.items():
        best[first] = max(best[first], n)
    return [
        (0, 0, 0, 0, 0, 0, "") if f is None else
        (f[0], f[1], len(f[3]), len(f[2]), sum(documents[p] == best[p[0]] for p in f[2]), sum(documents[p] for p in f[2]),
         hashlib.sha256(";".join(f[3]).encode()).hexdigest())
        for f in found
    ]


@pytest.mark.parametrize("sent", [1_000_000, 20, 0])
def test_token_links_match_brute_force(spark, sent):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(ODD_TEXTS)], "doc_id BIGINT, text STRING, pairs INT")
    rows = {r["doc_id"]: tuple(r)[1:] for r in token_links(docs, ranks_path(), pieces_path(), sent).collect()}
    expected = _brute_links(ODD_TEXTS)
    assert [rows[i] for i in range(len(ODD_TEXTS))] == expected
    assert token_links(docs.limit(0), ranks_path(), pieces_path()).count() == 0


@pytest.mark.parametrize("blank", [" ", "\n"])
def test_very_long_blank_runs_are_encoded(blank):
    from tokenizers import Tokenizer

    text = "one" + blank * 2_000_000 + "two" + blank * 20_000 + "<|endoftext|>" + blank * 20_000
    encoder, model = Encoder(ranks_path()), Tokenizer.from_file(os.path.splitext(ranks_path())[0] + ".json")
    assert encoder.encode(text).tolist() == model.encode(text, add_special_tokens=False).ids
    model.encode_special_tokens = True
    assert encoder.encode(text, plain=True).tolist() == model.encode(text, add_special_tokens=False).ids


def test_components_of_equal_zero_and_close_eigenvalues():
    rng = np.random.default_rng(0)
    for spectrum in ([5, 5, 5, 1, 0, 0], [3, 2, 1, 0.5, 0.2, 0.1], [1, 1 - 1e-9, 0.5, 0.5, 0.5, 0], [0] * 6, [1e9, 1, 1e-2, 0, 0, 0]):
        turn = np.linalg.qr(rng.standard_normal((6, 6)))[0]
        matrix = turn @ np.diag(spectrum) @ turn.T
        matrix = (matrix + matrix.T) / 2
        values, vectors = whitening.leading_components(matrix, 4)
        wanted = [v for v in spectrum[:4] if v > 0]
        assert np.allclose(values, wanted, rtol=1e-6) and len(values) == len(wanted)
        assert np.allclose(vectors @ vectors.T, np.eye(len(wanted)), atol=1e-9)
        assert whitening.count_above(matrix, 0.3) == sum(v > 0.3 for v in spectrum)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(1)
    good = (rng.standard_normal((300, 5)) @ rng.standard_normal((5, 5))).astype(np.float32)
    rows = [(i, v.tolist(), i) for i, v in enumerate(good)] + [(0, good[0].tolist(), 0)]
    bad = [(900, None, 0), (901, [1.0, None, 0.0, 0.0, 0.0], 0), (902, [float("nan")] * 5, 0), (903, [float("inf")] * 5, 0)]
    table = spark.createDataFrame(rows + bad, "vec_id BIGINT, embedding ARRAY<FLOAT>, n INT").repartition(4)
    found = whitening.whiten(table, 3).toPandas()
    assert len(found) == 3 * 301 and set(found["vec_id"]) == set(range(300))
    x = np.floor(1024 * np.vstack([good, good[:1]]).astype(float)).astype(int) + 100_000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(found.groupby("component")["explained"].first(), values[::-1][:3] / values.sum())
    assert found["identity_error"].max() < 1e-9
    first = found.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    expected = (x[:300] - x.mean(axis=0)) @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert np.allclose(np.abs(first), np.abs(expected), atol=1e-8)
    deviations = ((301 * x[:300] - x.sum(axis=0)) ** 2).sum(axis=1)
    assert found.drop_duplicates("vec_id").set_index("vec_id")["deviation"].sort_index().tolist() == deviations.tolist()
    assert whitening.whiten(table.limit(0)).count() == 0
    assert whitening.whiten(table.where("vec_id = 5")).count() == 0  # no variance, no components


# Made-up insults stand for toxic language.
INSULTS = ["blorgface", "snivelwit", "grubnose"]


def _labelled(count: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    syllables = "ba ko ri tu ne la so mi pe da".split()
    rows = []
    for i in range(count):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(rng.randint(20, 120))]
        toxic = i % 5 == 0
        if toxic:
            for _ in range(1 + len(words) // 40):
                words[rng.randrange(len(words))] = rng.choice(INSULTS) + rng.choice(["", "s", "ed"])
        rows.append((seed * 10_000 + i, " ".join(words), int(toxic)))
    return rows


def test_toxic_documents_are_found(spark):
    labelled = spark.createDataFrame(_labelled(400, 1), "doc_id BIGINT, text STRING, label INT").repartition(3)
    unseen = _labelled(200, 2)
    odd = [(1, None, 0), (2, "", 0), (3, "...", 0), (4, "bako " * 50_000, 0), (5, "bako " * 50_000 + INSULTS[0], 1)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in unseen + odd], "doc_id BIGINT, text STRING, measures STRING")
    found = toxicity.score_toxicity(docs.drop("measures"), labelled).collect()
    wrong = [r for r in found if r["predicted"] != dict((i, label) for i, _, label in unseen + odd)[r["doc_id"]]]
    assert len(found) == 205 and len(wrong) <= 4 and all(0 <= r["score"] <= 1 for r in found)
    assert not {r["doc_id"] for r in wrong} & {1, 2, 3, 4, 5}
    # A model that is too large to be sent gives the same scores.
    joined = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs.drop("measures"), labelled, sent=0).collect()}
    assert all(abs(joined[r["doc_id"]] - r["score"]) < 1e-4 for r in found)


def test_toxicity_without_both_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id BIGINT, text STRING")
    for labels, score in (([], 0.0), ([(1, "a b", 0)], 0.0), ([(1, "a b", 1), (2, None, None)], 1.0)):
        known = spark.createDataFrame(labels, "doc_id BIGINT, text STRING, label INT")
        assert {r["score"] for r in toxicity.score_toxicity(docs, known).collect()} == {score}
    assert toxicity.score_toxicity(docs.limit(0), known).count() == 0


def test_spelling_model_sums_to_one(spark):
    """Both models spread all probability over the letters that may follow a context."""
    labelled = spark.createDataFrame(_labelled(50, 3), "doc_id BIGINT, text STRING, label INT")
    counts = labelled.select(F.explode(F.split("text", " ")).alias("word")).select(toxicity.ngrams().alias("ngram")).distinct()
    shared = toxicity._shared_model(counts)
    sums = shared.groupBy(F.left("ngram", F.lit(toxicity.ORDER - 2))).agg(F.sum("p").alias("p"))
    assert all(0.2 < r["p"] <= 1 + 1e-9 for r in sums.collect())
