"""Jobs about the words of a corpus: searches, the keywords of each document, and collocations.

The first two start from the term frequencies ``(word, doc, tf)``, which are computed once and
stored, so every search and every weight reads the same index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.functions import tokens
from linework.operators import text as textops
from linework.plans.common import SQL_DOC, SQL_TOKENS, line_table
from linework.plans.corpus import CORPUS, TERM_FREQUENCY_SQL, documents_of
from linework.session import checkpoint_root

# Documents returned for a search, and words returned for a document.
BEST = 10


def stored_index(docs: DataFrame) -> DataFrame:
    """The term frequencies of ``docs`` (``doc``, ``line``), computed once and stored."""
    checkpoint_root(docs.sparkSession)
    return textops.term_frequency(docs).checkpoint()


def best_rows(rows: DataFrame, per: str, order: list, count: int) -> DataFrame:
    """The first ``count`` rows of each value of ``per`` by ``order``, numbered from 1 in ``rank``."""
    window = Window.partitionBy(per).orderBy(*order)
    ranked = rows.withColumn("rank", F.row_number().over(window).cast("bigint"))
    return ranked.where(F.col("rank") <= count)


def search(index: DataFrame, searches: DataFrame, count: int = BEST) -> DataFrame:
    """``(query, rank, doc, hits)``: the documents that hold all words of each search.

    ``searches`` has one text ``query`` per row; the order and repetition of its words do
    not matter. ``hits`` adds up the occurrences of the search's words in the document;
    the ``count`` documents with most hits are returned, ties by name. A search without
    words, or whose words share no document, returns nothing.

    Only documents with the rarest word of a search are looked at further, so very common words
    cost no more than rare ones.
    """
    wanted = searches.distinct().withColumn("words", F.array_distinct(tokens("query")))
    words = wanted.select("query", F.size("words").alias("needed"), F.explode("words").alias("word"))
    spread = textops.document_frequency(index.join(words.select("word").distinct(), "word", "left_semi"))
    # A word of no document is the rarest: its search finds nothing.
    by_rarity = F.struct(F.coalesce("df", F.lit(0)), "word")
    rarest = words.join(spread, "word", "left").groupBy("query").agg(F.min_by("word", by_rarity).alias("word"))
    candidates = index.join(rarest, "word").select("query", "doc")
    matches = (
        candidates.join(words, "query")
        .join(index, ["word", "doc"])
        .groupBy("query", "doc", "needed")
        .agg(F.sum("tf").alias("hits"), F.count(F.lit(1)).alias("found"))
        .where("found = needed")
    )
    return best_rows(matches, "query", [F.desc("hits"), "doc"], count).select("query", "rank", "doc", "hits")


def keywords(index: DataFrame, count: int = BEST) -> DataFrame:
    """``(doc, rank, word, tf, weight)``: the most characteristic words of each document.

    A word's ``weight`` is its count in the document times the logarithm of the share of
    documents that hold it, inverted; a word of every document weighs nothing. Equal
    weights rank by word.
    """
    documents = index.select("doc").distinct().count()
    weight = F.round(F.col("tf") * F.log(F.lit(float(documents)) / F.col("df")), 6)
    weighted = index.join(textops.document_frequency(index), "word").withColumn("weight", weight)
    return best_rows(weighted, "doc", [F.desc("weight"), "word"], count).select("doc", "rank", "word", "tf", "weight")


def repeated_lines(docs: DataFrame, share: int = 100) -> DataFrame:
    """``(query)``: the lines with words that occur in at least one of ``share`` documents."""
    total = docs.select("doc").distinct().count()
    spread = docs.where(F.size(tokens("line")) > 0).groupBy("line").agg(F.count_distinct("doc").alias("docs"))
    return spread.where(F.col("docs") * share >= total).select(F.col("line").alias("query"))


def index_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches the corpus for the words of each of its widely repeated lines."""
    docs = documents_of(line_table(spark, tables_dir, CORPUS))
    return search(stored_index(docs), repeated_lines(docs))


INDEX_SEARCH_SQL = f"""
WITH docs AS (SELECT {SQL_DOC} AS doc, line FROM corpus_lines),
tf AS ({TERM_FREQUENCY_SQL}),
searches AS (
    SELECT line AS query, list_distinct({SQL_TOKENS}) AS words FROM docs
    WHERE len({SQL_TOKENS}) > 0 GROUP BY line
    HAVING count(DISTINCT doc) * 100 >= (SELECT count(DISTINCT doc) FROM docs)
),
wanted AS (SELECT query, len(words) AS needed, unnest(words) AS word FROM searches),
matches AS (
    SELECT query, doc, sum(tf)::BIGINT AS hits FROM wanted JOIN tf USING (word)
    GROUP BY query, doc, needed HAVING count(*) = needed
)
SELECT query, row_number() OVER (PARTITION BY query ORDER BY hits DESC, doc)::BIGINT AS rank, doc, hits
FROM matches QUALIFY rank <= 10
"""


def document_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most characteristic words of each corpus document."""
    return keywords(stored_index(documents_of(line_table(spark, tables_dir, CORPUS))))


DOCUMENT_KEYWORDS_SQL = f"""
WITH tf AS ({TERM_FREQUENCY_SQL}),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
weighted AS (
    SELECT doc, word, tf, round(tf * ln((SELECT count(DISTINCT doc) FROM tf)::DOUBLE / df), 6) AS weight
    FROM tf JOIN df USING (word)
)
SELECT doc, row_number() OVER (PARTITION BY doc ORDER BY weight DESC, word)::BIGINT AS rank, word, tf, weight
FROM weighted QUALIFY rank <= 10
"""


def collocations(lines: DataFrame, least: int = 5) -> DataFrame:
    """``(first, second, n, lift)``: neighbouring words that stand together more often than chance.

    A pair is a word and the one directly after it on the same line. ``lift`` is its number ``n`` over the
    number to expect if words followed each other at random; pairs with fewer than ``least``
    occurrences or a lift of at most 1 are left out. Pairs are counted once, and how often a word
    comes first or second follows from those counts.
    """
    words = lines.select(tokens("line").alias("w")).where("size(w) > 1")
    length = F.size("w") - 1
    neighbours = F.arrays_zip(F.slice("w", F.lit(1), length), F.slice("w", F.lit(2), length))
    checkpoint_root(lines.sparkSession)
    pairs = words.select(F.inline(neighbours).alias("first", "second")).groupBy("first", "second").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    firsts = pairs.groupBy("first").agg(F.sum("n").alias("as_first"))
    seconds = pairs.groupBy("second").agg(F.sum("n").alias("as_second"))
    total = pairs.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()["n"]
    lift = F.col("n").cast("double") * total / (F.col("as_first").cast("double") * F.col("as_second"))
    frequent = pairs.where(F.col("n") >= least).join(firsts, "first").join(seconds, "second")
    return frequent.select("first", "second", "n", lift.alias("lift")).where("lift > 1")


def word_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`collocations` of the corpus table."""
    return collocations(line_table(spark, tables_dir, CORPUS))


WORD_COLLOCATIONS_SQL = f"""
WITH lines AS (SELECT {SQL_TOKENS} AS w FROM corpus_lines),
pairs AS (SELECT unnest(w[:-2]) AS first, unnest(w[2:]) AS second FROM lines WHERE len(w) > 1),
counted AS (SELECT first, second, count(*)::BIGINT AS n FROM pairs GROUP BY ALL),
weighed AS (
    SELECT first, second, n, n::DOUBLE * sum(n) OVER () / (
        (sum(n) OVER (PARTITION BY first))::DOUBLE * sum(n) OVER (PARTITION BY second)
    ) AS lift FROM counted
)
SELECT first, second, n, lift FROM weighed WHERE n >= 5 AND lift > 1
"""
