"""Find passages that repeat themselves word by word, and collapse them to one period.

A run is a stretch of words in which every word equals the one ``period`` words on, at least
three periods and 24 words long, that neither neighbouring word carries on. ``period`` is the
smallest for which this holds.

A stretch with period ``p`` is the same words twice, ``p`` apart, overlapping. So each run is a
maximal pair: two places that agree on the next words up to the end of the run and not one word
further, with different words to their left. Such pairs come from the suffixes of the text in
order. Neighbours are joined from the longest common prefix down, which builds the tree of
prefix intervals bottom up. When two intervals meet, places of one are paired with places of the
other if the words to their left differ in class and they are close enough for a run. Start, end
and period follow from the pair; nothing is extended word by word.

The overlap of a run's two copies is itself periodic, so the pair at the smallest period is
always next to each other among the places of an interval. Looking at neighbours is therefore
enough, and keeps the work near the text's length even if one word is all it holds.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 24
MIN_EXPONENT = 3


def word_numbers(words: list[bytes]) -> np.ndarray:
    """A number for each word, equal for equal words."""
    known: dict[bytes, int] = {}
    return np.array([known.setdefault(w, len(known)) for w in words], np.int64)


def prefix_ranks(numbers: np.ndarray, least: int) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, until no two are equal.

    Empty if already the first ``least`` words tell all suffixes apart.
    """
    ranks = [np.unique(numbers, return_inverse=True)[1].astype(np.int32)]
    width = 1
    while ranks[-1].max() < len(numbers) - 1:
        keys = ranks[-1].astype(np.int64) * (len(numbers) + 1)
        keys[:-width] += ranks[-1][width:] + 1
        ranks.append(np.unique(keys, return_inverse=True)[1].astype(np.int32))
        width *= 2
    return ranks if width >= least else []


def common_prefixes(order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """Words that each suffix in ``order`` shares with the one before it; 0 for the first."""
    shared = np.zeros(len(order), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        left, right = order[:-1] + shared[1:], order[1:] + shared[1:]
        inside = np.flatnonzero(np.maximum(left, right) < len(order))
        equal = inside[ranks[level][left[inside]] == ranks[level][right[inside]]]
        shared[equal + 1] += 1 << level
    return shared


def find_runs(numbers: np.ndarray, min_length: int = MIN_LENGTH,
              min_exponent: int = MIN_EXPONENT) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs, in order."""
    least = min_length - min_length // min_exponent  # what the two copies of a run share at least
    ranks = prefix_ranks(numbers, least) if len(numbers) >= min_length else []
    if not ranks:
        return []
    order = np.argsort(ranks[-1])
    shared = common_prefixes(order, ranks)
    del ranks
    joints = np.flatnonzero(shared >= least)
    joints = joints[np.argsort(-shared[joints], kind="stable")]
    left_word = [-1, *numbers.tolist()]  # at i: the word before place i
    # An interval is known by its first and last suffix, and holds its places in the text.
    places = {i: [p] for i, p in zip(joints.tolist(), order[joints].tolist())}
    places.update((i, [p]) for i, p in zip((joints - 1).tolist(), order[joints - 1].tolist()))
    first, last = {i: i for i in places}, {i: i for i in places}
    periods: dict[tuple[int, int], int] = {}
    for joint, length in zip(joints.tolist(), shared[joints].tolist()):
        start, end = first[joint - 1], last[joint]
        few, many = places.pop(start), places.pop(joint)
        if len(few) > len(many):
            few, many = many, few
        reach = length // (min_exponent - 1)
        for place in few:
            at = bisect_left(many, place)
            for other in many[max(at - 1, 0):at + 1]:
                a, b = (other, place) if other < place else (place, other)
                if (b - a <= reach and b - a + length >= min_length and left_word[a] != left_word[b]):
                    span = (a, b + length)
                    periods[span] = min(periods.get(span, b - a), b - a)
        for place in few:
            insort(many, place)
        places[start], first[end], last[start] = many, start, end
    return sorted((start, end - start, period) for (start, end), period in periods.items())


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def periodic_runs(documents: DataFrame, min_length: int = MIN_LENGTH,
                  min_exponent: int = MIN_EXPONENT) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row with ``doc_id, text``.

    ``runs`` lists ``start, length, period`` in words, by start and period. ``collapsed`` has the
    remaining words, joined by one blank. Words are what ASCII white space parts; a NULL text has
    none. Rows are looked at one by one, so repeated ids do no harm.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = (text or "").encode().split()
                runs = find_runs(word_numbers(words), min_length, min_exponent)
                columns = list(zip(*runs)) or [(), (), ()]
                rows.append((*columns, b" ".join(without_repeats(words, runs)).decode()))
            found = pd.DataFrame(rows, columns=["start", "length", "period", "collapsed"])
            yield found.assign(doc_id=batch["doc_id"].to_numpy())

    lists = "start array<long>, length array<long>, period array<long>, collapsed string, doc_id long"
    return documents.select("doc_id", "text").mapInPandas(run, lists).select(
        "doc_id", F.arrays_zip("start", "length", "period").alias("runs"), "collapsed")


def run_report(found: DataFrame) -> DataFrame:
    """Per document its number of runs, the one with most periods, and digests of runs and text.

    ``found`` comes from ``periodic_runs``. Of runs with equally many periods the first counts.
    """
    def more_periods(best, run):
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]),
                      run).otherwise(best)

    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    lines = F.transform("runs", lambda r: F.concat_ws(",", *[r[c].cast("string") for c in (
        "start", "length", "period")]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.withColumn("best", F.aggregate("runs", none, more_periods)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2(F.col("collapsed"), 256).alias("collapsed_sha256"))
