"""Align the tokens two vocabularies make of the same texts.

Both vocabularies cut the same bytes, so their tokens line up wherever one of each ends at the
same byte. Such ends cut a text into groups, the smallest stretches that both cover with whole
tokens, and link the two tokens that end there. How often the corpus links two tokens tells
which of one vocabulary stands for which of the other.

Finding the ends in common is a merge of two sorted lists. It is cut into pieces of equal work,
whatever the share of each list: a binary search along each diagonal of the merge says how many
ends of either list come before it. Pieces are merged on their own, and a group that begins in
one piece and ends in a later one is closed by the first common end there.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.common import saved
from wardflow.llm.tokens import in_chunks
from wardflow.session import read_table

# How the byte-level vocabulary cuts a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECE_WORK = 1 << 16
BLANK = "▁"  # stands for a blank in sentencepiece vocabularies


class BytePairs:
    """A byte-level vocabulary, read from a file of base64 tokens and their ranks."""

    def __init__(self, file: str):
        with open(file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.encoding = tiktoken.Encoding("texts", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.sizes[rank] = len(token)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Tokens of a blank and each text; byte-level tokens always give back their text."""
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class Pieces:
    """A sentencepiece vocabulary, which puts a blank in front of a text by itself."""

    def __init__(self, file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=file)
        ids = range(self.model.vocab_size())
        self.bytes = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace(BLANK, " ").encode()
                      for i, piece in zip(ids, map(self.model.id_to_piece, ids))]
        self.sizes = np.array([len(b) for b in self.bytes], np.int64)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Tokens of each text; none if they spell other bytes than a blank and the text.

        An empty text gets no blank, and so no tokens.
        """
        return [ids if b"".join(map(self.bytes.__getitem__, ids)) == b" " + text.encode() else []
                for ids, text in zip(self.model.encode(texts, num_threads=1), texts)]


@cache
def vocabularies(byte_file: str, piece_file: str) -> tuple[BytePairs, Pieces]:
    return BytePairs(byte_file), Pieces(piece_file)


def merge_pieces(a: np.ndarray, b: np.ndarray, work: int = PIECE_WORK) -> tuple[np.ndarray, np.ndarray]:
    """Where to cut two sorted lists so that each piece of their merge has ``work`` elements.

    An element of ``b`` stays with its equal in ``a``, so a piece may have one more.
    """
    diagonal = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        before = a[middle] <= b[diagonal[open_] - middle - 1]
        low[open_[before]] = middle[before] + 1
        high[open_[~before]] = middle[~before]
    other = diagonal - low
    inside = np.flatnonzero((low > 0) & (other < len(b)))
    other[inside] += a[low[inside] - 1] == b[other[inside]]
    return low, other


def common_ends(a: np.ndarray, b: np.ndarray, work: int = PIECE_WORK) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` (both rising) of the values that both have."""
    cuts_a, cuts_b = merge_pieces(a, b, work)
    found_a, found_b = [], []
    for start_a, end_a, start_b, end_b in zip(cuts_a[:-1], cuts_a[1:], cuts_b[:-1], cuts_b[1:]):
        own, other = a[start_a:end_a], b[start_b:end_b]
        if len(own) and len(other):
            at = np.minimum(np.searchsorted(other, own), len(other) - 1)
            equal = np.flatnonzero(other[at] == own)
            found_a.append(start_a + equal)
            found_b.append(start_b + at[equal])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *found_a]), np.concatenate([none, *found_b])


@cache
def _written(size: int) -> np.ndarray:
    """Each id with each of the signs that may follow it."""
    return np.array([f"{i}{sign}" for i in range(size) for sign in ",|;"], object)


def align(texts: list[str], first: BytePairs, second: Pieces, work: int = PIECE_WORK) -> pd.DataFrame:
    """``n_a, n_b, n_groups, groups, pairs, times`` of some texts, see ``aligned_tokens``."""
    ids_b = second.encode(texts)
    ids_a = [a if b else [] for a, b in zip(first.encode(texts), ids_b)]
    n_a, n_b = np.array([len(i) for i in ids_a]), np.array([len(i) for i in ids_b])
    a, b = (np.fromiter((i for own in ids for i in own), np.int64) for ids in (ids_a, ids_b))
    # All texts stand one behind the other, and both lists have an end where each text ends.
    at_a, at_b = common_ends(np.cumsum(first.sizes[a]), np.cumsum(second.sizes[b]), work)
    last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    last_a[at_a], last_b[at_b] = 1, 2
    # A group is written as its tokens of the first list, then those of the second.
    out = np.empty(len(a) + len(b), np.int64)
    group_a, group_b = np.cumsum(last_a) - last_a, (np.cumsum(last_b) - last_b) // 2
    out[np.arange(len(a)) + np.append(0, at_b + 1)[group_a]] = 3 * a + last_a
    out[np.arange(len(b)) + (at_a + 1)[group_b]] = 3 * b + last_b
    written = _written(max(len(first.sizes), len(second.sizes)))[out].tolist()
    ends = np.cumsum(n_a + n_b)
    link_ends = np.searchsorted(at_a, np.cumsum(n_a))
    links = np.split(a[at_a] * len(second.sizes) + b[at_b], link_ends[:-1])
    counted = [np.unique(own, return_counts=True) for own in links]
    return pd.DataFrame({
        "n_a": n_a, "n_b": n_b, "n_groups": np.diff(link_ends, prepend=0),
        "groups": ["".join(written[end - n:end])[:-1] for end, n in zip(ends.tolist(), (n_a + n_b).tolist())],
        "pairs": [pairs for pairs, _ in counted], "times": [times for _, times in counted]})


def aligned_tokens(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How the tokens of every row with ``doc_id, text`` line up.

    ``n_a`` and ``n_b`` count the tokens of the byte-level and of the sentencepiece vocabulary,
    without special tokens. ``groups`` lists their ids as ``a1,a2|b1;a3|b2,b3``. ``pairs`` are the
    different linked ids, as ``a`` times the size of the second vocabulary plus ``b``, and
    ``times`` says how often each is linked. NULL and empty texts, and those that the second
    vocabulary does not spell byte by byte, have no tokens. Every executor has to be able to open
    both files.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, second = vocabularies(byte_file, piece_file)
        for batch in batches:
            ids, start = batch["doc_id"].to_numpy(), 0
            for texts in in_chunks([t or "" for t in batch["text"]]):
                yield align(texts, first, second).assign(doc_id=ids[start:start + len(texts)])
                start += len(texts)

    return documents.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """``pair, links``: how often the corpus links two tokens.

    Of two tokens that end together, one ends with the other. So there are fewer pairs than bytes
    in the two vocabularies, however large the corpus is.
    """
    return aligned.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy(
        F.col("pairs").alias("pair")).agg(F.sum("times").alias("links"))


def with_link_counts(aligned: DataFrame, n_pieces: int) -> DataFrame:
    """Replace ``pairs`` and ``times`` by ``n_best`` and ``count_sum``.

    ``count_sum`` adds up, over the links of a text, how often the corpus has the link.
    ``n_best`` counts the links to the token that the second one is most often linked to.
    """
    counts = link_counts(aligned).toPandas().sort_values("pair")
    pairs, links = counts["pair"].to_numpy(np.int64), counts["links"].to_numpy(np.int64)
    most = np.zeros(n_pieces, np.int64)
    np.maximum.at(most, pairs % n_pieces, links)
    table = aligned.sparkSession.sparkContext.broadcast((pairs, links, links == most[pairs % n_pieces]))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, links, best = table.value
        for batch in batches:
            at = [np.searchsorted(pairs, own) for own in batch["pairs"]]
            batch["n_best"] = [int(times[best[i]].sum()) for i, times in zip(at, batch["times"])]
            batch["count_sum"] = [int(links[i] @ times) for i, times in zip(at, batch["times"])]
            yield batch.drop(columns=["pairs", "times"])

    kept = [f for f in aligned.schema.fields if f.name not in ("pairs", "times")]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["n_best long, count_sum long"])
    return aligned.mapInPandas(run, schema)


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens, groups and links of all documents, with the vocabularies in ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    byte_file, piece_file = (os.path.join(folder, f) for f in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    aligned = aligned_tokens(read_table(spark, data_dir, "documents"), byte_file, piece_file)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    kept = saved(aligned.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
                                digest.alias("groups_sha256"), "pairs", "times"), "aligned_tokens")
    n_pieces = len(vocabularies(byte_file, piece_file)[1].sizes)
    return with_link_counts(kept, n_pieces)
