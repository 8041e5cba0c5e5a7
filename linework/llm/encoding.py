"""Byte-level BPE encoding of texts inside Spark tasks."""

from __future__ import annotations

import base64
import json
import os
import re

import numpy as np

RANKS_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary splits a text before merging bytes.
WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
# The last blank of a run belongs to the next word.
ANY_BLANKS = WORDS + r"|\s+(?!\S)|\s+"
# The same for texts without runs of blanks; needs no look-ahead and so takes less time.
SINGLE_BLANKS = WORDS + r"|\s"
BLANK_RUN = re.compile(r"\s\s")
# Longer runs are merged apart from the rest: looking ahead from each of their blanks takes too much room.
LONG_RUN = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def ranks_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default that of the TOKENIZER_DIR variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def added_tokens(ranks: str) -> dict[str, int]:
    """Tokens that the vocabulary file beside a rank file adds to the ranks; none without such a file."""
    vocabulary = os.path.splitext(ranks)[0] + ".json"
    if not os.path.exists(vocabulary):
        return {}
    with open(vocabulary, encoding="utf-8") as file:
        return {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}


class Encoder:
    """Encodes texts with the ranks of a file that is read once, where the job is planned.

    Tasks receive the ranks with the function that uses them, so executors need no file.
    """

    def __init__(self, ranks: str) -> None:
        with open(ranks, "rb") as file:
            self._ranks = file.read()
        self._added = added_tokens(ranks)
        self._encodings: dict = {}

    def __getstate__(self) -> dict:
        return {"_ranks": self._ranks, "_added": self._added, "_encodings": {}}

    def _encoding(self, pattern: str):
        if pattern not in self._encodings:
            import tiktoken

            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self._ranks.splitlines())}
            self._encodings[pattern] = tiktoken.Encoding("byte-bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens=self._added)
        return self._encodings[pattern]

    def _encode(self, text: str, plain: bool) -> np.ndarray:
        encoding = self._encoding(ANY_BLANKS if BLANK_RUN.search(text) else SINGLE_BLANKS)
        return encoding.encode_to_numpy(text, allowed_special=set() if plain else "all", disallowed_special=())

    def encode(self, text: str | None, plain: bool = False) -> np.ndarray:
        """Token ids of ``text``. The string of an added token gives that token, unless ``plain``."""
        if not text:
            return np.empty(0, np.uint32)
        parts, at = [], 0
        for run in LONG_RUN.finditer(text) if len(text) >= 10000 else ():
            # The last blank belongs to the next word, if one follows.
            end = run.end()
            if end < len(text) and (plain or not text.startswith(tuple(self._added), end)):
                end -= 1
            parts.append(self._encode(text[at : run.start()], plain))
            parts.append(self._encoding(r"\s+").encode_to_numpy(text[run.start() : end]))
            at = end
        parts.append(self._encode(text[at:], plain))
        return np.concatenate(parts) if len(parts) > 1 else parts[0]

    def token_bytes(self) -> list[bytes]:
        """The bytes of every token, by id; empty for ids that the ranks leave out."""
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, self._ranks.splitlines())}
        return [ranks.get(i, b"") for i in range(max(ranks) + 1)]
