"""Alignment of the tokens that two tokenizers make of the same text.

Both token sequences cover the same bytes. Tokens that overlap belong together, so a text falls
into the smallest groups of tokens that both sequences agree on the ends of. The groups come from
pointer jumping: every token points to the token reaching farthest right among those it overlaps,
and doubling all pointers at once soon leads every token to the last token of its group.

Which token of one vocabulary stands for which of the other shows in how many documents link them.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.llm.encoding import Encoder, ranks_path
from linework.llm.tables import read_table, save, slices

PIECES_FILE = "piece_bpe_32k.model"
# Pairs of token ids that are sent whole to every task; links between rarer pairs are joined by shuffle.
SENT_PAIRS = 500_000
# Words whose alignments a task keeps.
CACHED_WORDS = 300_000
# A blank between two words. No token reaches over it: both tokenizers let it begin a token.
WORD_GAP = re.compile(r"(?<=\S) (?=\S)")


def pieces_path(folder: str | None = None) -> str:
    """The sentence-piece model in ``folder``, by default that of the TOKENIZER_DIR variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECES_FILE)


def _digits(size: int) -> np.ndarray:
    """The decimal text of every id below ``size``, one row each, with room for a separator."""
    width = len(str(size)) + 1
    return np.array([str(i).encode() for i in range(size)], f"S{width}").view(np.uint8).reshape(size, width)


def last_of_group(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """For every token the last token of its group, tokens of ``first`` before those of ``second``.

    Both arrays hold the ends of the tokens in bytes, ascending, and end at the same byte. The last token
    is always one of ``first``.
    """
    count = len(first)
    # The other side's token that holds a token's last byte reaches farthest right of all it overlaps.
    beyond = np.searchsorted(second, first)
    after = np.where(second[beyond] > first, count + beyond, np.arange(count))
    after = np.concatenate([after, np.searchsorted(first, second)])
    while True:
        farther = after[after]
        if (farther == after).all():
            return after
        after = farther


@dataclass(frozen=True)
class Alignment:
    """Two token sequences of one text, cut into groups, with the links between their tokens.

    ``first_groups`` and ``second_groups`` number each token's group from 0. Link ``i`` joins the
    tokens at ``links[0][i]`` and ``links[1][i]``; the bytes that they share end at ``link_ends[i]``.
    """

    first_ids: np.ndarray
    second_ids: np.ndarray
    first_groups: np.ndarray
    second_groups: np.ndarray
    links: tuple[np.ndarray, np.ndarray]
    link_ends: np.ndarray


class Aligner:
    """Aligns a byte-level BPE with a sentence-piece model, both read where the job is planned."""

    def __init__(self, ranks: str, pieces: str) -> None:
        self._encoder = Encoder(ranks)
        with open(pieces, "rb") as file:
            self._pieces = file.read()
        self._tools: tuple | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_tools": None}

    def _load(self) -> tuple:
        if self._tools is None:
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=self._pieces)
            first = self._encoder.token_bytes()
            second = [
                bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
                for i in range(model.get_piece_size())
            ]
            sizes = [np.array([len(t) for t in tokens]) for tokens in (first, second)]
            self._tools = model, first, second, *sizes, _digits(len(first)), _digits(len(second))
        return self._tools

    @property
    def second_size(self) -> int:
        """Number of ids of the sentence-piece model."""
        return len(self._load()[2])

    @property
    def within_words(self) -> bool:
        """Whether no token of the sentence-piece model holds a blank after another character."""
        return not any(b" " in token.lstrip(b" ") for token in self._load()[2])

    def align(self, text: str | None) -> Alignment | None:
        """The alignment of a blank and ``text``; None if that is empty or if one of the tokenizers changes it."""
        if not text:
            return None
        model, first, second, first_sizes, second_sizes, *_ = self._load()
        whole = " " + text
        a = self._encoder.encode(whole, plain=True)
        b = np.array(model.encode(text, num_threads=1), np.uint32)
        source = whole.encode("utf-8", "surrogatepass")
        for ids, tokens in ((a, first), (b, second)):
            if b"".join(map(tokens.__getitem__, ids.tolist())) != source:
                return None
        a_ends, b_ends = np.cumsum(first_sizes[a]), np.cumsum(second_sizes[b])
        last = last_of_group(a_ends, b_ends)
        group = np.unique(last, return_inverse=True)[1]
        # Between two neighbouring ends of either side lies one link.
        ends = np.union1d(a_ends, b_ends)
        links = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        return Alignment(a, b, group[: len(a)], group[len(a) :], links, ends)

    def render(self, alignment: Alignment) -> bytes:
        """The groups as text: ids joined by ``,``, the sides of a group by ``|``, groups by ``;``."""
        *_, first_digits, second_digits = self._load()
        a, b = alignment.first_groups, alignment.second_groups
        groups = np.arange(a[-1] + 1)
        a_ends, b_ends = np.searchsorted(a, groups, "right"), np.searchsorted(b, groups, "right")
        # A token comes after those of its own side and the other side's tokens of earlier groups; the
        # first side's tokens of a group also come before the second's.
        a_places = np.arange(len(a)) + np.concatenate([[0], b_ends])[a]
        b_places = np.arange(len(b)) + a_ends[b]
        text = np.zeros((len(a) + len(b), max(first_digits.shape[1], second_digits.shape[1])), np.uint8)
        for places, ids, digits, ends, mark in (
            (a_places, alignment.first_ids, first_digits, a_ends, b"|"),
            (b_places, alignment.second_ids, second_digits, b_ends, b";"),
        ):
            text[places, : digits.shape[1]] = digits[ids]
            marks = np.full(len(places), ord(","), np.uint8)
            marks[ends - 1] = ord(mark)
            text[places, (digits[ids] != 0).sum(axis=1)] = marks
        return text[text != 0].tobytes()[:-1]


class WordAligner:
    """Aligns texts word by word and keeps the alignments of words, since most words recur."""

    def __init__(self, aligner: Aligner) -> None:
        self._aligner, self._size, self._within_words = aligner, aligner.second_size, aligner.within_words
        self._clear()

    def _clear(self) -> None:
        self._places: dict[str, int] = {}
        self._texts: list[bytes] = []
        # For each word its tokens on both sides, groups and links, where its links begin, and whether a tokenizer changes it.
        self._numbers = [np.empty((0, 6), np.int64)]
        self._links = [np.empty(0, np.int64)]
        self._link_count = 0

    def _learn(self, words: list[str]) -> None:
        """Aligns ``words``, which neither begin nor end with blanks if there are several, all at once."""
        alignment = self._aligner.align(" ".join(words))
        if alignment is None and len(words) > 1:
            self._learn(words[: len(words) // 2])
            self._learn(words[len(words) // 2 :])
            return
        self._places.update(zip(words, range(len(self._places), len(self._places) + len(words))))
        if alignment is None:
            self._texts.append(b"")
            self._numbers.append(np.array([[0, 0, 0, 0, 0, 1]]))
            return
        a = alignment
        ends = np.cumsum([len(w.encode("utf-8", "surrogatepass")) + 1 for w in words])
        link_cuts = np.searchsorted(a.link_ends, ends, "right")
        first_cuts, second_cuts = a.links[0][link_cuts - 1] + 1, a.links[1][link_cuts - 1] + 1
        group_cuts = a.first_groups[first_cuts - 1] + 1
        cuts = np.column_stack([first_cuts, second_cuts, group_cuts, link_cuts])
        starts = np.vstack([np.zeros((1, 4), np.int64), cuts[:-1]])
        self._numbers.append(np.column_stack([cuts - starts, starts[:, 3] + self._link_count, np.zeros(len(words), np.int64)]))
        self._links.append(a.first_ids[a.links[0]].astype(np.int64) * self._size + a.second_ids[a.links[1]])
        self._link_count += len(self._links[-1])
        text = self._aligner.render(a) + b";"
        text_ends = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(";"))[group_cuts - 1].tolist()
        self._texts += [text[i:j] for i, j in zip([0, *[end + 1 for end in text_ends]], text_ends)]

    def __call__(self, texts: pd.Series) -> list[tuple]:
        """``(n_a, n_b, n_groups, n_links, groups, pairs, times)`` of each text."""
        if len(self._places) > CACHED_WORDS:
            self._clear()
        split = [(WORD_GAP.split(t) if self._within_words else [t]) if t else [""] for t in texts]
        new = set().union(*split).difference(self._places)
        plain = [w for w in new if self._within_words and w and not (w[0].isspace() or w[-1].isspace())]
        for i in range(0, len(plain), 500):
            self._learn(plain[i : i + 500])
        for word in new.difference(plain):
            self._learn([word])
        self._numbers, self._links = [np.vstack(self._numbers)], [np.concatenate(self._links)]
        return [self._text(words) for words in split]

    def _text(self, words: list[str]) -> tuple:
        at = list(map(self._places.__getitem__, words))
        numbers = self._numbers[0][np.array(at)]
        *totals, links, _, changed = numbers.sum(axis=0).tolist()
        if changed:
            return 0, 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int32)
        sizes = numbers[:, 3]
        places = np.repeat(numbers[:, 4] - np.cumsum(sizes) + sizes, sizes) + np.arange(links)
        pairs = np.sort(self._links[0][places])
        first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
        times = np.diff(first, append=links).astype(np.int32)
        digest = hashlib.sha256(b";".join(map(self._texts.__getitem__, at))).hexdigest()
        return *totals, links, digest, pairs[first], times


def align_documents(docs: DataFrame, aligner: Aligner) -> DataFrame:
    """Each document's alignment: ``(row, doc_id, n_a, n_b, n_groups, n_links, groups_sha256, pairs, times)``.

    ``pairs`` holds the distinct pairs of linked ids, each as the first id times the size of the second
    vocabulary plus the second id, and ``times`` how many links each has. ``row`` tells rows apart.
    """

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordAligner(aligner)
        for batch in slices(batches, 200):
            found = pd.DataFrame(words(batch["text"]), columns=["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])
            yield found.assign(doc_id=batch["doc_id"].to_numpy())

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = f"n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT, groups_sha256 STRING, pairs ARRAY<BIGINT>, times ARRAY<INT>, doc_id {doc_id}"
    return docs.select("doc_id", "text").mapInPandas(align, schema).withColumn("row", F.monotonically_increasing_id())


def count_pairs(aligned: DataFrame, second_size: int) -> DataFrame:
    """``(pair, documents, best)``: how many documents link a pair of ids, and 1 in ``best`` if no other
    pair with the same first id has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    # A window holds at most one row for each id of the second vocabulary.
    same_first = Window.partitionBy(F.floor(F.col("pair") / second_size))
    best = (F.col("documents") == F.max("documents").over(same_first)).cast("int")
    return counts.select("pair", "documents", best.alias("best"))


def _sum_links(aligned: DataFrame, pairs: DataFrame, sent: int) -> DataFrame:
    """``(row, n_best, count_sum)`` of the rows that have links."""
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times")).alias("pair", "times"))
    # Few pairs make up most links. The most frequent ones, at most ``sent``, go to every task.
    sizes = pairs.groupBy("documents").agg(F.count("*").alias("n"))
    sizes = sizes.withColumn("so_far", F.sum("n").over(Window.orderBy(F.desc("documents"))))
    least = sizes.where(F.col("so_far") <= sent).agg(F.min("documents").alias("least")).first()["least"]
    frequent = F.broadcast(pairs.where(F.col("documents") >= least) if least is not None else pairs.limit(0))

    def add_up(joined: DataFrame) -> DataFrame:
        return joined.groupBy("row").agg(
            F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum")
        )

    sums = add_up(links.join(frequent, "pair"))
    if least != 1:
        rare = pairs.where(F.col("documents") < least) if least is not None else pairs
        sums = sums.unionByName(add_up(links.join(frequent, "pair", "left_anti").join(rare, "pair")))
    return sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def token_links(docs: DataFrame, ranks: str, pieces: str, sent: int = SENT_PAIRS) -> DataFrame:
    """How the tokens of two vocabularies match in each row of ``docs``, and how usual the matches are.

    Returns ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)``. ``count_sum`` adds up, over
    the document's links, the number of documents that link the same ids; ``n_best`` counts the links that
    no other partner of their first id exceeds in that number. Null and empty texts, and texts that
    a tokenizer changes, have no tokens: all numbers are 0 and the digest is empty. Repeated rows
    count as documents of their own.
    """
    aligner = Aligner(ranks, pieces)
    aligned = save(align_documents(docs, aligner), "token-links")
    pairs = save(count_pairs(aligned, aligner.second_size), "token-pairs")
    return aligned.join(_sum_links(aligned, pairs, sent), "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256",
    )


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`token_links` of the documents table between the 50k byte-level BPE and the 32k sentence-piece model."""
    return token_links(read_table(spark, tables_dir, "documents"), ranks_path(), pieces_path())
