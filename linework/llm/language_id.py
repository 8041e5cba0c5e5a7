"""Language identification with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones. A letter trigram is bound from the
vectors of its letters, each rotated by its position; a text is the bundle (sum) of its
trigrams, and a language the bundle of its texts. A text gets the language whose profile has
the largest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm.tables import read_table, save, slices

SIZE = 512
UNDETERMINED = "und"
# Trigrams whose vectors a task keeps, 4 * SIZE bytes each.
CACHED_TRIGRAMS = 20_000
# Labelled texts of a language that its profile is learnt from, about.
FIT_ROWS = 5_000
# A text is in none of the learnt languages if it scores below this share of what the nearest
# language's own texts score on average. Texts of a few words can score as low.
FLOOR = 0.25
GAP = ord(" ")


def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a blank for what is not a letter."""
    table = np.full(0x110000, GAP, np.int64)
    for point in range(len(table)):
        char = chr(point)
        if char.isalpha():
            table[point] = ord(char.lower()[0])
    return table


class TextVectors:
    """Turns texts into bundles of trigram vectors."""

    def __init__(self) -> None:
        self._table = _letters()
        self._letter_vectors: dict[int, np.ndarray] = {}
        self._rows: dict[int, int] = {}
        self._vectors = np.empty((CACHED_TRIGRAMS, SIZE), np.float32)

    def _letter(self, letter: int) -> np.ndarray:
        vector = self._letter_vectors.get(letter)
        if vector is None:
            random = np.random.default_rng(1_000_003 + letter)
            vector = self._letter_vectors[letter] = (2 * random.integers(0, 2, SIZE) - 1).astype(np.int8)
        return vector

    def _bind(self, trigram: int) -> np.ndarray:
        first, second, third = trigram >> 42, (trigram >> 21) & 0x1FFFFF, trigram & 0x1FFFFF
        return np.roll(self._letter(first), 2) * np.roll(self._letter(second), 1) * self._letter(third)

    def _find(self, trigrams: list[int]) -> np.ndarray:
        rows = self._rows
        if len(rows) + len(trigrams) > CACHED_TRIGRAMS:
            rows.clear()
        places = list(map(rows.get, trigrams))
        if None in places:
            for trigram in set(trigrams).difference(rows):
                self._vectors[len(rows)] = self._bind(trigram)
                rows[trigram] = len(rows)
            places = list(map(rows.get, trigrams))
        return self._vectors[places]

    def __call__(self, text: str | None) -> np.ndarray | None:
        """The unit vector of ``text``, or None if it has no letters."""
        points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = self._table[points]
        if not (letters != GAP).any():
            return None
        letters = np.concatenate([[GAP], letters, [GAP]])
        blank = letters == GAP
        letters = letters[~(blank & np.concatenate([[False], blank[:-1]]))]
        trigrams, counts = np.unique((letters[:-2] << 42) | (letters[1:-1] << 21) | letters[2:], return_counts=True)
        bundle = np.zeros(SIZE, np.float32)
        for i in range(0, len(trigrams), 4096):
            bundle += counts[i : i + 4096].astype(np.float32) @ self._find(trigrams[i : i + 4096].tolist())
        norm = np.linalg.norm(bundle)
        return bundle / norm if norm else bundle


@dataclass(frozen=True)
class Profiles:
    """The learnt languages, their unit vectors, one row each, and the mean score of their texts."""

    languages: list[str]
    vectors: np.ndarray
    means: list[float]


def learn_profiles(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> Profiles:
    """Profiles from ``labelled`` (``doc_id``, ``text``, ``lang``).

    A language with more than ``fit_rows`` texts is learnt from about that many, chosen by a
    hash of the id. Rows whose language is null, blank or ``und``, or whose text has no letters,
    teach nothing.
    """
    labelled = labelled.where(F.trim("lang") != "").where(F.col("lang") != UNDETERMINED)
    counts = save(labelled.groupBy("lang").agg(F.count("*").alias("n")), "language-counts")
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    chosen = labelled.join(F.broadcast(counts), "lang").where(chance * F.col("n") < fit_rows)

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectors, sums = TextVectors(), {}
        for batch in slices(batches):
            for lang, text in zip(batch["lang"], batch["text"]):
                vector = vectors(text)
                if vector is not None:
                    sums[lang] = sums.get(lang, 0) + np.append(vector, 1).astype(np.float64)  # the last place counts texts
        if sums:
            yield pd.DataFrame({"lang": list(sums), "bundle": [s.tolist() for s in sums.values()]})

    parts = chosen.select("lang", "text").mapInPandas(bundle, "lang STRING, bundle ARRAY<DOUBLE>")
    place = parts.select("lang", F.posexplode("bundle").alias("i", "x")).groupBy("lang", "i").agg(F.sum("x").alias("x"))
    # One vector for each language comes to the driver, whatever the number of texts.
    rows = place.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("i", "x"))).alias("v")).orderBy("lang").collect()
    sums = np.array([[e["x"] for e in r["v"]] for r in rows]).reshape(-1, SIZE + 1)
    vectors, texts = sums[:, :-1].astype(np.float32), sums[:, -1]
    norms = np.maximum(np.linalg.norm(vectors, axis=1), 1e-12)
    # The mean cosine of unit vectors with their sum is the sum's length over their number.
    return Profiles([r["lang"] for r in rows], vectors / norms[:, None], (norms / texts).tolist())


def identify(docs: DataFrame, profiles: Profiles, keep: list[str]) -> DataFrame:
    """``docs`` reduced to the columns ``keep``, with ``lang_pred`` and ``score``.

    ``score`` is the cosine with the profile, at least 0. Texts that are null or have no
    letters are ``und`` with score 0, as are all texts if no language was learnt.
    """

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectors = TextVectors()
        for batch in slices(batches):
            found = []
            for text in batch["text_to_identify"]:
                vector = vectors(text) if profiles.languages else None
                if vector is None:
                    found.append((UNDETERMINED, 0.0))
                else:
                    cosines = profiles.vectors @ vector
                    best = int(cosines.argmax())
                    found.append((profiles.languages[best], float(np.clip(cosines[best], 0, 1))))
            yield batch.drop(columns="text_to_identify").assign(lang_pred=[f[0] for f in found], score=[f[1] for f in found])

    kept = docs.select(*keep, F.col("text").alias("text_to_identify"))
    schema = docs.select(*keep, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return kept.mapInPandas(predict, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of all documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document: ``(doc_id, held_out, lang_pred, score)``."""
    docs = read_table(spark, tables_dir, "documents")
    profiles = learn_profiles(docs.where(~held_out()).select("doc_id", "text", "lang"))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), profiles, ["doc_id", "held_out"])


def drop_undetermined(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text has letters, with the text's language in ``lang``.

    Learns from the rows that state a language. A text that resembles no learnt language keeps
    ``lang`` as it was. If no row states a language, there is nothing to tell
    languages by, and the rows keep ``lang`` as it was.
    """
    profiles = learn_profiles(docs.select("doc_id", "text", "lang"))
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")
    found = identify(docs.select(row, "text"), profiles, ["row"]).where(F.col("lang_pred") != UNDETERMINED)
    floors = F.create_map(*[F.lit(x) for lang, mean in zip(profiles.languages, profiles.means) for x in (lang, FLOOR * mean)])
    lang = F.when(F.col("score") >= floors[F.col("lang_pred")], F.col("lang_pred")).otherwise(F.col("row.lang"))
    return found.select(*[lang.alias(c) if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns])
