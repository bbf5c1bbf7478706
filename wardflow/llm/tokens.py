"""Count the tokens a byte-level BPE vocabulary makes of texts.

The vocabulary's merges are applied to many words at once. The symbols of a batch of
words lie in one ragged array; in each round every word merges its own lowest-ranked
pair, wherever the pair stands in it, until no word has a pair left that merges. The
symbols that survive are the tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.session import read_table

# How byte-level vocabularies cut a text into words before merging.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
NO_MERGE = np.iinfo(np.int64).max
MAX_TOKENS = 512
CHUNK_CHARS = 1_000_000
KNOWN_WORDS = 400_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class TokenCounter:
    """Counts tokens with the vocabulary of a ``tokenizers`` JSON file."""

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as f:
            spec = json.load(f)
        ids = spec["model"]["vocab"]
        self.size = len(ids)
        self.byte_ids = np.array([ids[c] for c in byte_characters()])
        merges = [(ids[a] * self.size + ids[b], ids[a + b]) for a, b in spec["model"]["merges"]]
        keys = np.array([key for key, _ in merges])
        self.merged = np.array([new for _, new in merges])
        self.rank_of = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank_of]
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.words = regex.compile(WORDS)
        self.known: dict[str, int] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank_of[at], NO_MERGE)

    def merge(self, words: list[bytes]) -> np.ndarray:
        """Symbols left of each (non-empty) word when nothing merges any more."""
        lengths = np.array([len(w) for w in words])
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), lengths)
        counts = lengths.copy()
        # ranks[i] is that of the pair that symbol i makes with its right neighbour.
        ranks = np.append(self._ranks(symbols[:-1], symbols[1:]), NO_MERGE)
        ranks[np.cumsum(lengths) - 1] = NO_MERGE
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(word)))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            counts[word[starts]] = sizes
            active = lowest != NO_MERGE
            if not active.all():
                symbols, word, ranks, lowest = (a[active] for a in (symbols, word, ranks, lowest))
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == lowest)
            # In a run such as "aaa" the pairs overlap: every second one merges.
            order = np.arange(len(at))
            first = np.append(True, np.diff(at) != 1)
            at = at[(order - np.maximum.accumulate(np.where(first, order, 0))) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            last = np.append(word[1:] != word[:-1], True)
            ends = last[at + 1]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            symbols, word, ranks = symbols[keep], word[keep], ranks[keep]
            at = place[at]
            ranks[at[ends]] = NO_MERGE
            inner = at[~ends]
            ranks[inner] = self._ranks(symbols[inner], symbols[inner + 1])
            before = at[at > 0]
            before = before[word[before - 1] == word[before]]
            ranks[before - 1] = self._ranks(symbols[before - 1], symbols[before])
        return counts

    def _split(self, text: str) -> tuple[list[str], int]:
        if self.special is None or not self.special.search(text):
            return self.words.findall(text), 0
        parts = self.special.split(text)
        return [w for part in parts for w in self.words.findall(part)], len(parts) - 1

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special token's string counts as one token."""
        split = [self._split(text) for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = list({w for words, _ in split for w in words}.difference(self.known))
        if new:
            self.known.update(zip(new, self.merge([w.encode() for w in new]).tolist()))
        return [sum(map(self.known.__getitem__, words)) + extra for words, extra in split]


def in_chunks(texts: list[str], chars: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Consecutive texts of about ``chars`` characters together, or one longer text."""
    chunk, size = [], 0
    for text in texts:
        if chunk and size + len(text) > chars:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


def count_tokens(documents: DataFrame, vocabulary: str,
                 max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row with ``doc_id, text``.

    Whole texts are counted, without begin or end tokens. A NULL text counts as empty
    and has no tokens. ``vocabulary`` is a file that every executor can open.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(vocabulary)
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "n_bytes": [len(t.encode()) for t in texts],
                "n_tokens": [n for chunk in in_chunks(texts) for n in counter.count(chunk)]})

    counted = documents.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with the vocabulary in ``TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
