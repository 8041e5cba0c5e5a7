"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. All but the last return rows with
the columns of the documents table; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linework.llm.encoding import ranks_path
from linework.llm.exact_dedup import drop_copies, open_index
from linework.llm.language_id import drop_undetermined
from linework.llm.mixing import mix_once
from linework.llm.near_dedup import drop_near_copies
from linework.llm.packing import packed_pieces
from linework.llm.tables import read_table, save
from linework.session import scratch_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sets ``lang`` from the text and drops documents without letters."""
    return drop_undetermined(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text, starting from an empty digest index."""
    return drop_copies(docs, open_index(spark, scratch_path(spark, "digest-index"), docs.count()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group linked at a similarity of 0.8 or more."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps four fifths of the words, spread by length class, language and source."""
    return mix_once(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of 2,048 tokens."""
    return packed_pieces(docs, ranks_path())


STAGES = [
    ("language identification", identify_languages),
    ("exact de-duplication", drop_exact_copies),
    ("near de-duplication", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each stored before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
