"""Toxic documents, found with two Kneser-Ney models of how words are spelt.

One model learns the words of toxic documents, the other those of ordinary ones. Both predict a
word letter by letter from the five before it. Where a model has seen little, it backs off to
shorter contexts whose counts the two share, so a rare spelling says little about toxicity.

What a word says is the difference between its two log-likelihoods for each letter. A document
is judged by the average over its words and by its most toxic word, which finds single insults in
long texts. Words are compared by spelling, so unseen forms of a known stem are found too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.llm.language_id import held_out
from linework.llm.tables import broadcast_if_small, read_table, save, slices

# Letters of the longest n-gram: a context and the letter after it.
ORDER = 6
DISCOUNT = 0.75
# Longer runs of letters, as in scripts without blanks, are cut into words of this length.
WORD = re.compile(r"\w{1,32}")
# Labelled documents that the counts leave out, about, to weigh the two measures with.
WEIGHED_ROWS = 4_000
# N-grams that are sent whole to every task, 12 bytes each; a larger model is joined instead.
SENT_NGRAMS = 5_000_000
CACHED_WORDS = 300_000
TOXIC_FROM = 0.7


def words_of(text: str | None) -> list[str]:
    """The lower-case words of ``text``: runs of letters, digits and underscores."""
    return WORD.findall(text.lower()) if text else []


def _count_words(labelled: DataFrame) -> DataFrame:
    """``(word, ordinary, toxic)``: occurrences in the documents of each label."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            for label, texts in batch.groupby("label")["text"]:
                words = Counter()
                for text in texts:
                    words.update(words_of(text))
                yield pd.DataFrame({"word": np.array(list(words), object), "label": label, "n": list(words.values())})

    counted = labelled.select("label", "text").mapInPandas(count, "word STRING, label INT, n BIGINT")

    def total(label: int) -> Column:
        return F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0))

    return counted.groupBy("word").agg(total(0).alias("ordinary"), total(1).alias("toxic"))


def ngrams(word: str = "word") -> Column:
    """The n-grams of a word, one for each letter and one for its end; blanks stand around it."""
    padded = F.concat(F.lit(" " * (ORDER - 1)), F.col(word), F.lit(" "))
    return F.explode(F.transform(F.sequence(F.lit(1), F.length(word) + 1), lambda i: F.substr(padded, i, F.lit(ORDER))))


def _shared_model(longest: DataFrame) -> DataFrame:
    """``(ngram, p)``: Kneser-Ney probabilities of the n-grams one letter shorter than ``longest``.

    An n-gram counts once for each letter that stands before it anywhere, whatever the label.
    """
    levels = []
    for length in range(ORDER - 1, 0, -1):
        longest = longest.groupBy(F.right("ngram", F.lit(length)).alias("ngram")).agg(F.count("*").alias("n"))
        levels.append((length, longest))
    model = None
    for length, level in reversed(levels):
        # A context has at most as many rows as there are different letters.
        context = Window.partitionBy(F.left("ngram", F.lit(length - 1)))
        total, kinds = F.sum("n").over(context), F.count("*").over(context)
        level = level.select(
            "ngram",
            F.right("ngram", F.lit(length - 1)).alias("shorter"),
            ((F.col("n") - DISCOUNT) / total).alias("own"),
            (DISCOUNT * kinds / total).alias("backoff"),
            (1 / kinds).alias("even"),
        )
        if model is None:
            model = level.select("ngram", (F.col("own") + F.col("backoff") * F.col("even")).alias("p"))
        else:
            shorter = model.withColumnRenamed("ngram", "shorter")
            model = level.join(shorter, "shorter").select("ngram", (F.col("own") + F.col("backoff") * F.col("p")).alias("p"))
    return model


def learn_spelling(labelled: DataFrame) -> DataFrame:
    """``(ngram, difference)``: how much likelier toxic documents continue a word this way.

    ``labelled`` has ``text`` and ``label``, 1 for toxic and 0 for ordinary documents; all of it
    is counted. ``difference`` is that of the natural logarithms. Rows one letter shorter hold the difference
    for a context whose next letter neither label has seen: there the models differ only in how far they back off.
    """
    words = _count_words(labelled)
    counts = words.select("ordinary", "toxic", ngrams().alias("ngram")).groupBy("ngram")
    counts = save(counts.agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")), "spelling-counts")
    context = F.left("ngram", F.lit(ORDER - 1))

    def backoff(label: str, over=lambda c: c) -> tuple[Column, Column]:
        total, kinds = over(F.sum(label)), over(F.count_if(F.col(label) > 0))
        return total, F.when(total > 0, DISCOUNT * kinds / total).otherwise(1.0)

    def likelihood(label: str) -> Column:
        total, rest = backoff(label, lambda c: c.over(Window.partitionBy(context)))
        own = F.when(total > 0, F.greatest(F.col(label) - DISCOUNT, F.lit(0.0)) / total).otherwise(0.0)
        return own, rest

    (toxic, toxic_rest), (ordinary, ordinary_rest) = likelihood("toxic"), likelihood("ordinary")
    seen = counts.select(
        "ngram",
        F.right("ngram", F.lit(ORDER - 1)).alias("shorter"),
        toxic.alias("toxic"),
        toxic_rest.alias("toxic_rest"),
        ordinary.alias("ordinary"),
        ordinary_rest.alias("ordinary_rest"),
    )
    shared = _shared_model(counts.select("ngram")).withColumnRenamed("ngram", "shorter")
    ratio = (F.col("toxic") + F.col("toxic_rest") * F.col("p")) / (F.col("ordinary") + F.col("ordinary_rest") * F.col("p"))
    unseen = counts.groupBy(context.alias("ngram")).agg(F.log(backoff("toxic")[1] / backoff("ordinary")[1]).alias("difference"))
    return seen.join(shared, "shorter").select("ngram", F.log(ratio).alias("difference")).unionByName(unseen)


FACTORS = np.random.default_rng(23).integers(1, 1 << 62, ORDER, dtype=np.uint64) | np.uint64(1)


def _hashes(letters: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` code points in ``letters``."""
    mixed = np.full(len(letters) - length + 1, length, np.uint64)
    for i in range(length):
        mixed += letters[i : i + len(mixed)].astype(np.uint64) * FACTORS[i]
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class SpellingScorer:
    """Scores words with a model of :func:`learn_spelling` that is sent to the tasks."""

    def __init__(self, model: DataFrame) -> None:
        def shorten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for length, rows in batch.groupby(batch["ngram"].str.len()):
                    keys = _hashes(_points("".join(rows["ngram"])), length)[::length]
                    yield pd.DataFrame({"keys": [keys.tobytes()], "differences": [rows["difference"].to_numpy(np.float32).tobytes()]})

        # A few large values instead of a row for each n-gram keep the driver's memory small.
        parts = list(model.mapInPandas(shorten, "keys BINARY, differences BINARY").toLocalIterator())
        keys = np.frombuffer(b"".join(p["keys"] for p in parts), np.int64)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._differences = np.frombuffer(b"".join(p["differences"] for p in parts), np.float32)[order]
        self._known: dict[str, float] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": {}}

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = hashes.view(np.int64)
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return self._keys[at] == keys, self._differences[at]

    def _learn(self, words: list[str]) -> None:
        gap = " " * (ORDER - 1)
        letters = _points(gap + gap.join(words) + " ")
        last = letters[ORDER - 1 :] != ord(" ")
        # An n-gram ends in a letter or in the blank just after one.
        ends = np.flatnonzero(last | np.concatenate([[False], last[:-1]]))
        found, difference = self._find(_hashes(letters, ORDER)[ends])
        _, rest = self._find(missing := _hashes(letters, ORDER - 1)[ends[~found]])
        difference[~found] = np.where(self._find(missing)[0], rest, 0)
        sizes = np.array([len(w) + 1 for w in words])
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        self._known.update(zip(words, (np.add.reduceat(difference.astype(np.float64), starts) / sizes).tolist()))

    def __call__(self, texts: pd.Series) -> list[tuple[float, float]]:
        """``(mean, peak)`` of the words of each text; 0 and 0 without words."""
        split = [words_of(t) for t in texts]
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
        new = list(set().union(*split).difference(self._known)) if len(self._keys) else []
        for i in range(0, len(new), 100_000):
            self._learn(new[i : i + 100_000])
        scores = [[self._known.get(w, 0.0) for w in words] for words in split]
        return [(sum(s) / len(s), max(s)) if s else (0.0, 0.0) for s in scores]


def _measure_by_join(docs: DataFrame, model: DataFrame, columns: list[str]) -> DataFrame:
    """:func:`measure` with a model of any size: words, not documents, meet its n-grams."""
    stored = save(docs.select(F.struct(*columns).alias("kept"), "text").withColumn("row", F.monotonically_increasing_id()), "toxicity-rows")

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            for row, text in zip(batch["row"], batch["text"]):
                words = Counter(words_of(text))
                yield pd.DataFrame({"row": row, "word": np.array(list(words), object), "n": list(words.values())})

    held = save(stored.select("row", "text").mapInPandas(split, "row BIGINT, word STRING, n BIGINT"), "toxicity-words")
    parts = held.select("word").distinct().select("word", ngrams().alias("ngram"))
    context = model.select(F.col("ngram").alias("context"), F.col("difference").alias("rest"))
    found = parts.join(model, "ngram", "left").withColumn("context", F.left("ngram", F.lit(ORDER - 1))).join(context, "context", "left")
    scores = found.groupBy("word").agg(F.avg(F.coalesce("difference", "rest", F.lit(0.0))).alias("score"))
    sums = held.join(scores, "word").groupBy("row").agg(
        (F.sum(F.col("n") * F.col("score")) / F.sum("n")).alias("mean"), F.max("score").alias("peak")
    )
    return stored.select("row", "kept").join(sums, "row", "left").select(
        "kept.*", F.array(F.coalesce("mean", F.lit(0.0)), F.coalesce("peak", F.lit(0.0))).alias("measures")
    )


def measure(docs: DataFrame, model: DataFrame | SpellingScorer, columns: list[str]) -> DataFrame:
    """The ``columns`` of ``docs`` and ``measures``: the mean and the highest difference of its words.

    ``model`` is one of :func:`learn_spelling`, or a scorer made from it.
    """
    if isinstance(model, DataFrame):
        return _measure_by_join(docs, model, columns)
    scorer = model

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            yield batch.drop(columns="text").assign(measures=[list(m) for m in scorer(batch["text"])])

    schema = docs.select(*columns, F.array(F.lit(0.0)).alias("measures")).schema
    return docs.select(*columns, "text").mapInPandas(score, schema)


def score_toxicity(docs: DataFrame, labelled: DataFrame, sent: int = SENT_NGRAMS) -> DataFrame:
    """``docs`` without ``text``, with ``score`` from 0 to 1 and ``predicted``, 1 from a score of 0.7.

    ``labelled`` has ``doc_id``, ``text`` and ``label`` (1 toxic, 0 ordinary; other rows are left out). The
    language models count all of it but for about ``WEIGHED_ROWS`` documents, chosen by a hash of
    the id, which weigh the two measures. Texts without words are scored too. If only one label
    occurs, every document gets that label's score, 0 or 1; with no labels at all it is 0.
    """
    labelled = labelled.where("label IN (0, 1)").select("doc_id", "text", F.col("label").cast("int").alias("label"))
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    columns = [c for c in docs.columns if c != "text"]
    if len(counts) < 2:
        scored = docs.select(*columns, F.lit(float(next(iter(counts), 0))).alias("score"))
    else:
        chance = F.pmod(F.xxhash64("doc_id", "label"), F.lit(1 << 30)) / (1 << 30)
        weighed = F.coalesce(chance < min(0.25, WEIGHED_ROWS / sum(counts.values())), F.lit(False))
        model = save(learn_spelling(labelled.where(~weighed)), "spelling-model")
        if model.count() <= sent:
            model = SpellingScorer(model)
        rows = save(measure(labelled.where(weighed), model, ["label"]), "toxicity-measures")
        scored = measure(docs, model, columns).select(*columns, _weigh(rows, "measures").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def _weigh(rows: DataFrame, measures: str) -> Column:
    """The probability of label 1 as an expression over the array column ``measures``.

    ``rows`` has ``label`` and ``measures``. Both labels weigh the same. Without one of them the highest
    difference decides alone: 0 where no word is likelier in toxic documents.
    """
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    weights, constant = [0.0, 4.0], -4.0
    if len(counts) == 2:
        balance = F.when(F.col("label") == 1, 0.5 / counts[1]).otherwise(0.5 / counts[0])
        rows = rows.select(F.col("label").cast("double").alias("label"), balance.alias("weight"), array_to_vector("measures").alias("features"))
        fitted = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=50).fit(rows)
        weights, constant = fitted.coefficients.toArray().tolist(), float(fitted.intercept)
    total = F.lit(constant)
    for i, weight in enumerate(weights):
        total = total + weight * F.get(measures, F.lit(i))
    return 1 / (1 + F.exp(-total))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document: ``(doc_id, held_out, score, predicted)``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out()).where("toxic IN (0, 1)")
    # Sent to the texts where they lie, up to a checked size; only beyond it are texts shuffled.
    labels = broadcast_if_small(save(labels.select("doc_id", F.col("toxic").alias("label")), "toxicity-labels"))
    return score_toxicity(docs.select("doc_id", held_out().alias("held_out"), "text"), docs.join(labels, "doc_id"))
