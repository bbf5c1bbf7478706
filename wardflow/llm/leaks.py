"""Find benchmark items in texts, also when their passages come in another order.

Greedy string tiling covers an item with pieces of a text: the longest run of words that
both share is marked in both, then the longest that is left, until only runs below the
least length remain. Shuffled or interrupted copies keep a high coverage. Case and punctuation
do not count, so a quote in capitals or with other commas is still a quote. In scripts without
blanks each character is a word. Items shorter than the least run have to occur whole. Runs are found by
Karp-Rabin hashes of word windows, and only texts that share enough of them are tiled.

The benchmark is the query set: it is read in blocks of bounded size, and each block is held
against all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from string import punctuation
from unicodedata import category

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.common import saved, word_count
from wardflow.llm.words import runs, word_hashes
from wardflow.session import read_table

LEAST_RUN = 4
LEAST_COVERAGE = 0.5
BLOCK_WORDS = 1_000_000
FILTER_BITS = 22
# Characters of scripts that put no blanks between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}ー\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
UNSPACED_WORD = regex.compile(UNSPACED + r"\p{M}*")
BLANKS = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))


@cache
def _parts_words(char: str) -> bool:
    """Whether a character beyond ASCII is punctuation or a space."""
    return not char.isascii() and category(char)[0] in "PZ"


@cache
def _is_unspaced(char: str) -> bool:
    return UNSPACED_WORD.match(char) is not None


def plain_text(text: str | None) -> str:
    """The words of a text in one case, with blanks between them and for all punctuation."""
    text = (text or "").casefold()
    if not text.isascii():
        chars = set(text)
        for char in filter(_parts_words, chars):
            text = text.replace(char, " ")
        if any(map(_is_unspaced, chars)):
            text = UNSPACED_WORD.sub(r" \g<0> ", text)
    return text.encode().translate(BLANKS).decode()


def common_runs(item_at: np.ndarray, text_at: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """Longest common runs ``(-length, item position, text position)`` from equal windows."""
    diagonal = text_at - item_at
    order = np.lexsort((item_at, diagonal))
    item_at, text_at, diagonal = item_at[order], text_at[order], diagonal[order]
    first = np.flatnonzero(np.concatenate(
        [[True], (np.diff(diagonal) != 0) | (np.diff(item_at) != 1)]))
    lengths = np.diff(np.append(first, len(order))) + width - 1
    return list(zip((-lengths).tolist(), item_at[first].tolist(), text_at[first].tolist()))


def tiled_words(found: list[tuple[int, int, int]], n_item: int, least: int) -> int:
    """Words of the item that greedy tiling marks, longest runs first."""
    heapify(found)
    item, text = np.zeros(n_item, bool), set()
    while found:
        length, i, t = heappop(found)
        free = [not item[i + k] and t + k not in text for k in range(-length)]
        if all(free):
            item[i:i - length] = True
            text.update(range(t, t - length))
            continue
        # Part of the run is taken by now: what is left of it waits for its turn.
        edges = np.flatnonzero(np.diff(np.array([False, *free, False], np.int8)))
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start >= least:
                heappush(found, (start - end, i + start, t + start))
    return int(item.sum())


class Block:
    """Items of a benchmark, as plain texts, and where each window of words stands in them."""

    def __init__(self, items: list[tuple], width: int):
        self.width = width
        self.ids = [item_id for item_id, _ in items]
        words = list(word_hashes([text for _, text in items]))
        self.sizes = np.array([len(w) for w in words])
        windows = [runs(w, width) for w in words]
        keys = np.concatenate([*windows, np.zeros(0, np.uint64)])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.item = np.repeat(np.arange(len(items)), [len(w) for w in windows])[order]
        self.at = np.concatenate([*map(np.arange, map(len, windows)), np.zeros(0, int)])[order]
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[self.keys >> np.uint64(64 - FILTER_BITS)] = True

    def coverages(self, words: np.ndarray, least: float) -> list[tuple]:
        """``(item id, coverage)`` of the items that a text covers to at least ``least``."""
        windows = runs(words, self.width)
        text_at = np.flatnonzero(self.seen[windows >> np.uint64(64 - FILTER_BITS)])
        if not len(text_at):
            return []
        low = np.searchsorted(self.keys, windows[text_at])
        hits = np.searchsorted(self.keys, windows[text_at], side="right") - low
        text_at = np.repeat(text_at, hits)
        seeds = np.repeat(low - np.cumsum(hits) + hits, hits) + np.arange(len(text_at))
        item, at = self.item[seeds], self.at[seeds]
        # No tiling covers more words than the shared windows do.
        distinct = np.unique(np.stack([item, at]), axis=1)[0]
        most = np.bincount(distinct, minlength=len(self.ids)) * self.width
        found = []
        for i in np.flatnonzero((most > 0) & (most >= least * self.sizes)).tolist():
            if self.sizes[i] == self.width:
                found.append((self.ids[i], 1.0))
                continue
            own = item == i
            covered = tiled_words(common_runs(at[own], text_at[own], self.width),
                                  int(self.sizes[i]), self.width)
            if covered >= least * self.sizes[i]:
                found.append((self.ids[i], covered / float(self.sizes[i])))
        return found


def item_blocks(items: list[tuple], width: int) -> list[Block]:
    """One block for the items of at least ``width`` words and one for each smaller number."""
    by_width: dict[int, list[tuple]] = {}
    for item_id, text in items:
        text = plain_text(text)
        by_width.setdefault(min(width, len(text.encode().split())), []).append((item_id, text))
    return [Block(own, words) for words, own in by_width.items() if words]


def find_leaks(documents: DataFrame, benchmark: DataFrame, least_run: int = LEAST_RUN,
               least_coverage: float = LEAST_COVERAGE, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``doc_id, item_id, coverage`` for every text that gives away a benchmark item.

    ``coverage`` is the share of the item's words that the text's tiles cover, whatever their
    case and punctuation. Items with fewer words than ``least_run`` match texts that hold all
    their words in a row. What has no words matches nothing. Repeated items are each reported.
    """
    spark = documents.sparkSession
    items = benchmark.select("item_id", "text")
    unspaced = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(UNSPACED))
    words = items.agg(F.sum(word_count(F.col("text")) + unspaced)).first()[0] or 0
    blocks = words // block_words + 1
    found = None
    for number in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number)
        block = spark.sparkContext.broadcast(item_blocks([tuple(r) for r in own.collect()], least_run))

        def run(batches: Iterator[pd.DataFrame], block=block) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(doc_id, *hit) for doc_id, text in
                        zip(batch["doc_id"], word_hashes(list(map(plain_text, batch["text"]))))
                        for part in block.value for hit in part.coverages(text, least_coverage)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "coverage"])

        hits = documents.select("doc_id", "text").mapInPandas(
            run, "doc_id long, item_id long, coverage double")
        found = hits if found is None else found.unionByName(hits)
    return found


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document how many benchmark items it gives away, and whether it can stay."""
    documents = read_table(spark, data_dir, "documents")
    leaks = saved(find_leaks(documents, read_table(spark, data_dir, "benchmark")), "leaks")
    by_document = leaks.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.max("coverage").alias("coverage"),
        F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    return (documents.select("doc_id").join(by_document, "doc_id", "left")
            .select("doc_id", F.coalesce("n_items", F.lit(0)).alias("n_items"), "item_ids",
                    F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
                    F.col("n_items").isNull().alias("kept")))
