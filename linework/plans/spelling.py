"""Corrections for misspelt words: the established word that takes the fewest edits.

Words are never compared all with all. Two words within two edits agree in a key: a short word
is indexed by what is left of it after up to two deletions, a long one by its three thirds, of
which two edits leave one intact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions import tokens
from linework.plans.common import line_table
from linework.plans.corpus import CORPUS
from linework.session import checkpoint_root

# Longest word that is indexed by deletions; the number of these grows with the square of the length.
SHORT = 12
# Shortest word to correct, and the shortest that may be two edits away from its correction.
SHORTEST = 3
TWO_EDITS = 6


def _with_deletions(words: Column) -> Column:
    """The words of an array, none of them empty, and all that lack one of their characters."""

    def shorter(word: Column) -> Column:
        places = F.sequence(F.lit(1), F.length(word))
        return F.transform(places, lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))

    return F.array_distinct(F.concat(words, F.flatten(F.transform(words, shorter))))


def _deletion_keys(words: DataFrame) -> DataFrame:
    """Adds ``kind`` and ``key``: each word with up to two characters deleted."""
    keys = _with_deletions(_with_deletions(F.array("word")))
    return words.select("*", F.lit(0).alias("kind"), F.explode(keys).alias("key"))


def _third(length: str, moved: str = "0") -> list[Column]:
    """``kind`` and ``key``: third number ``third`` of a word of ``length`` characters, found ``moved`` places on."""
    start = f"({length} * third) div 3"
    end = f"({length} * (third + 1)) div 3"
    return [
        F.expr(f"int({length} * 3 + third)").alias("kind"),
        F.expr(f"substring(word, int({start} + 1 + {moved}), int({end} - {start}))").alias("key"),
    ]


def corrections(words: DataFrame) -> DataFrame:
    """``(word, suggestion, edits, n)``: the likeliest correction of each word that occurs once.

    ``words`` has each distinct ``word`` with its number ``n`` of occurrences. Words that occur more
    than once are established. An edit inserts, deletes or replaces a character. Words of 3 to 5
    characters may be one edit away from their correction, longer ones two. The suggestion takes the
    fewest edits, then is the most frequent, then the first by name; words without one are left out.
    """
    length = F.length("word")
    established = words.where((F.col("n") > 1) & (length >= SHORTEST - 1))
    suspects = words.where((F.col("n") == 1) & (length >= SHORTEST)).select("word")

    thirds = F.explode(F.array(*map(F.lit, range(3)))).alias("third")
    long_words = established.where(length > SHORT).select("*", thirds)
    known = _deletion_keys(established.where(length <= SHORT)).unionByName(
        long_words.select("word", "n", *_third("length(word)"))
    )
    near = F.array(*map(F.lit, range(-2, 3)))
    probes = (
        suspects.where(length > SHORT - 2)
        .select("word", F.explode(near).alias("longer"))
        .select("word", (length + F.col("longer")).alias("target"))
        .where(F.col("target") > SHORT)
        .select("word", "target", thirds)
        .select("word", "target", "third", F.explode(near).alias("moved"))
        .where("(target * third) div 3 + moved >= 0")
    )
    asked = _deletion_keys(suspects.where(length <= SHORT + 2)).unionByName(probes.select("word", *_third("target", "moved")))

    pairs = asked.join(known.withColumnRenamed("word", "suggestion"), ["kind", "key"])
    edits = F.levenshtein("word", "suggestion", 2)
    allowed = F.when(length < TWO_EDITS, 1).otherwise(2)
    within = pairs.withColumn("edits", edits).where((F.col("edits") > 0) & (F.col("edits") <= allowed))
    best = within.groupBy("word").agg(F.min(F.struct("edits", (-F.col("n")).alias("rarity"), "suggestion")).alias("best"))
    return best.select("word", "best.suggestion", F.col("best.edits").cast("bigint").alias("edits"), (-F.col("best.rarity")).alias("n"))


def spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`corrections` of the words that occur only once in the corpus."""
    occurrences = line_table(spark, tables_dir, CORPUS).select(F.explode(tokens("line")).alias("word"))
    checkpoint_root(spark)
    return corrections(occurrences.groupBy("word").agg(F.count(F.lit(1)).alias("n")).checkpoint())
