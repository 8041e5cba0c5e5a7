"""The operators on documents against brute-force versions, on small made-up tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from linework.llm import exact_dedup, language_id, mixing, near_dedup, packing, quality_rules, sharding, token_counts
from linework.llm.encoding import Encoder, ranks_path
from linework.session import scratch_path

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, digest STRING, row INT"
WORDS = "stone river paper cloud green seven market winter letter garden silver window".split()


def _text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(words))


def _rows() -> list[tuple]:
    """Made-up documents: plain, empty, null, short, very long, exact and near copies."""
    rows = [(i, _text(i, 60), "en", f"s{i % 3}", "x", i) for i in range(40)]
    rows += [(100 + i, _text(1, 60), "en", "s0", None, 0) for i in range(30)]
    rows += [(200, _text(2, 60).replace(" ", "\n ", 3), "en", None, "y", 1), (201, _text(3, 60) + " more", None, "s1", "y", 1)]
    # A chain: each text shares most of its words with the next, but not with the last.
    long = _text(77, 200).split()
    rows += [(300 + i, " ".join(long[i * 8 : i * 8 + 120]), "en", "s2", "z", 2) for i in range(6)]
    rows += [(400, None, "en", "s0", "z", 2), (401, "", None, None, None, None), (402, " \t\n", "en", "s0", "z", 2)]
    rows += [(403, "One two", "en", "s0", "z", 2), (404, "one TWO", "en", "s0", "z", 2), (405, "Ünï \U0001f600 a  b\n\n c   ", "en", "s0", "z", 2)]
    return rows + [(500, _text(9, 30_000), "en", "s0", "z", 2)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _index(spark):
    return exact_dedup.open_index(spark, scratch_path(spark, "test-index"))


def _best_copies(rows):
    """For each bare text the id that stays: most code points, then the smallest id."""
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    return {bare: (min(g)[1], len(g)) for bare, g in groups.items()}


def test_exact_copies_follow_the_longest_text(spark, docs, empty):
    want = _best_copies(_rows())
    found = {r.doc_id: r for r in exact_dedup.assign_copies(docs, _index(spark)).collect()}
    assert len(found) == len(_rows())
    for i, text, *_ in _rows():
        bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        assert (found[i].keep_id, found[i].group_size) == want[bare]
        assert found[i].kept == (i == want[bare][0])
        assert found[i].text_sha256 == hashlib.sha256(bare.encode()).hexdigest()
    assert exact_dedup.assign_copies(empty, _index(spark)).count() == 0


def test_a_digest_index_remembers_earlier_batches(spark, docs):
    index = _index(spark)
    first = exact_dedup.drop_copies(docs.where("doc_id < 20"), index)
    assert first.columns == docs.columns and first.count() == 20
    rest = exact_dedup.drop_copies(docs, exact_dedup.open_index(spark, index.location))
    want = {keep for keep, _ in _best_copies(_rows()).values()}
    early = {b for b, (_, _) in _best_copies([r for r in _rows() if r[0] < 20]).items()}
    left = {keep for b, (keep, _) in _best_copies(_rows()).items() if b not in early}
    assert {r.doc_id for r in rest.collect()} == left and left < want


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(rows, percent):
    sets = {i: _shingles(t) for i, t, *_ in rows}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    low = min(root[a], root[b])
                    root[a] = root[b] = low
                    changed = True
    return root, sets


@pytest.mark.parametrize("percent", [80, 85])
def test_near_copies_match_all_pairs(docs, empty, percent):
    root, sets = _components(_rows(), percent)
    found = {r.doc_id: r for r in near_dedup.near_copies(docs, percent).collect()}
    assert {i: r.component_id for i, r in found.items()} == root
    assert all(r.n_shingles == len(sets[i]) and r.kept == (root[i] == i) for i, r in found.items())
    kept = near_dedup.drop_near_copies(docs, percent)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in root if root[i] == i}
    assert near_dedup.near_copies(empty, percent).count() == 0


def test_large_buckets_are_searched_in_blocks(docs, monkeypatch):
    monkeypatch.setattr(near_dedup, "SEARCH_SHINGLES", 150)
    root, _ = _components(_rows(), 80)
    assert {r.doc_id: r.component_id for r in near_dedup.near_copies(docs, 80).collect()} == root


def test_texts_that_share_an_id_are_decided_apart(spark):
    first, other, third = _text(9001, 60), _text(9002, 60), _text(9003, 60)
    rows = [(1, first), (2, first + " end"), (2, other), (3, other + " end"), (4, third), (4, third + " end"), (None, third)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    kept = [tuple(r) for r in near_dedup.drop_near_copies(docs).collect()]
    assert len(kept) == 4 and {(1, first), (2, other), (None, third)} < set(kept) and [i for i, _ in kept].count(4) == 1
    found = sorted((r.doc_id, r.component_id, r.kept) for r in near_dedup.near_copies(docs).where("doc_id < 4").collect())
    assert found == [(1, 1, True), (2, 1, False), (2, 2, True), (3, 2, False)]


def test_linked_groups_match_all_pairs():
    rng = np.random.default_rng(3)
    for _ in range(60):
        base = rng.integers(0, 60, 20)
        sets = [np.unique(np.where(rng.random(20) < rng.random() * 0.4, rng.integers(60, 300, 20), base)).astype(np.uint64) for _ in range(12)]
        rows = [(i, " ".join(f"{x}" for x in s)) for i, s in enumerate(sets)]
        root = {i: i for i, _ in rows}
        for _ in rows:
            for a in root:
                for b in root:
                    common = len(np.intersect1d(sets[a], sets[b]))
                    if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                        root[a] = root[b] = min(root[a], root[b])
        want = {frozenset(i for i in root if root[i] == r) for r in root.values()}
        assert {frozenset(g) for g in near_dedup.linked_groups(sets, 80)} == {g for g in want if len(g) > 1}


def test_shards_are_level_and_stable(docs, empty):
    rows = sharding.assign_shards(docs, shards=4).collect()
    assert len(rows) == len(_rows())
    sizes = [sorted(r.slot for r in rows if r.shard == s) for s in range(4)]
    assert all(slots == list(range(len(slots))) for slots in sizes)
    assert max(map(len, sizes)) - min(map(len, sizes)) <= 1
    text = {i: (t or "").encode() for i, t, *_ in _rows()}
    assert all(r.size == len(text[r.doc_id]) + 1 and r.text_crc32 == zlib.crc32(text[r.doc_id]) for r in rows)
    assert sharding.assign_shards(empty).count() == 0


def test_another_shard_moves_few_rows():
    counts = {cell: 50 for cell in range(1 << sharding.CELL_BITS)}

    def places(shards):
        return {(c, k): s for c, first, end, s, _ in sharding.fill_ring(counts, shards) for k in range(first, end)}

    before, after = places(8), places(9)
    assert len(before) == len(after) == 50 * len(counts)
    assert sum(before[k] != after[k] for k in before) < 0.3 * len(before)


def test_pieces_hold_every_token_once(docs, empty):
    encoder = Encoder(ranks_path())
    pieces = packing.pack(docs, ranks_path(), sequence=64).collect()
    own, filled = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == sum(len(x) for x in own.setdefault(p.doc_id, [])) // 4 and len(p.ids) == 4 * p.length
        own[p.doc_id].append(bytes(p.ids))
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for i, text, *_ in _rows():
        assert b"".join(own[i]) == np.append(encoder.encode(text), 1).astype("<u4").tobytes()
    for number, parts in filled.items():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and (ends[-1] == 64 or number == max(filled))
    assert packing.pack(empty, ranks_path()).count() == 0


def test_hilbert_neighbours_are_next_to_each_other():
    side = np.arange(8)
    points = np.array(np.meshgrid(side, side, side)).reshape(3, -1).T
    keys = packing.hilbert_keys(points, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_encoding_matches_the_tokenizer_file():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = Encoder(ranks_path())
    # Made-up texts that hold the string of an added token.
    added = ["one<|endoftext|>two", "one  <|endoftext|> <|endoftext|>\n two", "<|endoftext|>", "<|endoftext|"]
    for text in [r[1] for r in _rows()[:75]] + added:
        assert encoder.encode(text).tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_length_sums_answer_every_limit(spark, docs):
    lengths = [len(Encoder(ranks_path()).encode(t)) for _, t, *_ in _rows()]
    histogram = token_counts.length_histogram(token_counts.token_lengths(docs, ranks_path())).cache()
    for r in histogram.collect():
        assert r.documents == lengths.count(r.n_tokens) and r.tokens_from == sum(n for n in lengths if n >= r.n_tokens)
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)
    limits = [0, 5, 200, 10**6]
    for r in token_counts.at_limits(histogram, limits).collect():
        assert r.truncated_tokens == sum(min(n, r.context) for n in lengths)
        assert r.longer_documents == sum(n > r.context for n in lengths)
    assert token_counts.quantile(histogram, 0.5).first()[0] == sorted(lengths)[(len(lengths) - 1) // 2]


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame(
        [("a", "x", 10), ("a", "y", 1000), ("b", "x", 500), ("b", "y", 500)], "level0 STRING, level1 STRING, tokens BIGINT"
    )
    found = {(r.level0, r.level1): r.granted for r in mixing.leaf_budgets(leaves, 2, {}, 0.5, 1).collect()}
    # 1,005 tokens, half for each of a and b; what a.x cannot give comes from a.y.
    assert found == pytest.approx({("a", "x"): 10, ("a", "y"): 492.5, ("b", "x"): 251.25, ("b", "y"): 251.25})


def test_a_mixture_meets_its_budgets(docs, empty):
    levels, weights = [F.col("lang"), F.col("source")], {("en", "s1"): 3.0}
    taken = mixing.mix(docs, levels, weights, share=1.0, epochs=3).select("doc_id", "mix.*").collect()
    assert max(r.epoch for r in taken) <= 2 and len({(r.doc_id, r.epoch) for r in taken}) == len(taken)
    again = mixing.mix(docs, levels, weights, share=1.0, epochs=3).select("doc_id", "mix.*").collect()
    assert sorted((r.doc_id, r.epoch) for r in taken) == sorted((r.doc_id, r.epoch) for r in again)
    usual = docs.where("doc_id < 500")  # without the very long text, which is taken whole
    once = mixing.mix_once(usual, share=0.5)
    words = sum(len((t or "").split()) for i, t, *_ in _rows() if i < 500)
    assert once.columns == docs.columns and once.count() == once.select("doc_id").distinct().count()
    leaves, longest = 12, 120
    assert words / 2 - leaves <= sum(len((r.text or "").split()) for r in once.collect()) <= words / 2 + leaves * longest
    assert mixing.mix_once(empty).count() == 0


def test_budgets_hold_for_scripts_without_blanks(spark):
    texts = {"en": "some words with blanks " * 25, "zh": "今天天气很好" * 20, "th": "วันนี้อากาศดี" * 10}
    docs = spark.createDataFrame([(i, texts[lang], lang) for i, lang in enumerate(list(texts) * 40)], "doc_id BIGINT, text STRING, lang STRING")
    sizes = {r.lang: r.n for r in docs.groupBy("lang").agg(F.max(mixing.word_count()).alias("n")).collect()}
    assert sizes == {"en": 100, "zh": 120, "th": 130}
    taken = mixing.mix(docs, [F.col("lang")], {}, share=0.5).groupBy("lang").agg(F.sum("mix.tokens").alias("n"), F.max("mix.epoch").alias("epoch"))
    budget = 40 * sum(sizes.values()) / 2 / 3
    assert all(r.epoch == 0 and budget <= r.n < budget + sizes[r.lang] for r in taken.collect())


def test_languages_are_told_apart(spark):
    # Made-up sentences, each language with letters pairs of its own.
    rng = random.Random(1)
    parts = {"aa": ["tion", "the", "ing"], "bb": ["sch", "ung", "ein"], "cc": ["éau", "que", "oir"]}
    rows = [(i, " ".join("".join(rng.choices(parts[l], k=2)) for _ in range(20)), l) for i, l in enumerate(list(parts) * 30)]
    odd = [(900, None, "aa"), (901, "", None), (902, "12 !?", "bb"), (903, "thetion", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id BIGINT, text STRING, lang STRING")
    profiles = language_id.learn_profiles(docs.where(~language_id.held_out()))
    found = {r.doc_id: r for r in language_id.identify(docs, profiles, ["doc_id"]).collect()}
    assert all(found[i].lang_pred == lang and 0 < found[i].score <= 1 for i, _, lang in rows)
    assert [found[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "aa"]
    kept = language_id.drop_undetermined(docs)
    assert kept.columns == docs.columns and kept.count() == len(rows) + 1
    foreign = spark.createDataFrame([(910, "Ещё один день у моря", None)], docs.schema)
    more = language_id.drop_undetermined(docs.unionByName(foreign))
    assert {r.doc_id: r.lang for r in more.collect()} == {i: lang for i, _, lang in rows} | {903: "aa", 910: None}
    none = language_id.learn_profiles(docs.where("false"))
    assert language_id.identify(docs, none, ["doc_id"]).where("lang_pred <> 'und'").count() == 0


def test_texts_stay_where_no_language_is_stated(spark):
    rows = [(1, "a clean text", None), (2, "Ещё один", "und"), (3, "天気", ""), (4, "12 !?", None), (5, "", None), (6, None, None)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING")
    assert sorted(map(tuple, language_id.drop_undetermined(docs).collect())) == rows[:3]


def test_quality_rules_learn_held_out_texts(spark):
    # Made-up texts; the poor ones shout or repeat themselves.
    good = [(i, _text(i, 50), 1) for i in range(120)]
    poor = [(200 + i, _text(i, 50).upper() if i % 2 else "word " * 60, 0) for i in range(120)]
    rows = good + poor
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id BIGINT, text STRING")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 3] + [(900, None)], "doc_id BIGINT, quality INT")
    scored = {r.doc_id: r for r in quality_rules.score_quality(docs, quality_rules.fit_quality(docs, labels)).collect()}
    assert sum(scored[i].predicted == q for i, _, q in rows if i % 3 == 0) >= 76
    assert len(scored) == len(rows) + 2 and all(0 <= r.score <= 1 for r in scored.values())
