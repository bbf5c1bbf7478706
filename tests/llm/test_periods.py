"""Runs of repeating words, against a scan of every period on rows made up for the tests."""

import random
from hashlib import sha256

import numpy as np

from wardflow.llm.periods import find_runs, periodic_runs, run_report


def runs_of_every_period(words: list, min_length: int, min_exponent: int) -> list:
    found = {}
    for period in range(1, len(words) // min_exponent + 1):
        start = None
        for i in range(len(words) + 1 - period):
            repeats = i + period < len(words) and words[i] == words[i + period]
            if repeats and start is None:
                start = i
            if not repeats and start is not None:
                if i + period - start >= max(min_length, min_exponent * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_runs_equal_those_of_a_plain_scan():
    rng = random.Random(5)
    for _ in range(1500):
        words = rng.choices(range(rng.choice([1, 2, 3, 6])), k=rng.randint(0, 60))
        words = (words + words[:rng.randint(0, 9)] * rng.randint(1, 8) + words[:3]) * rng.randint(1, 3)
        limits = rng.choice([24, 9, 5]), rng.choice([2, 3, 4])
        assert find_runs(np.array(words, np.int64), *limits) == runs_of_every_period(words, *limits)


def test_long_texts_of_few_words():
    assert find_runs(np.zeros(200_000, np.int64)) == [(0, 200_000, 1)]
    assert find_runs(np.tile(np.arange(7), 20_000)) == [(0, 140_000, 7)]


def test_documents_are_collapsed_to_one_period(spark):
    chorus = "la la li lo " * 8
    rows = [(1, "so it goes " + chorus + "end"), (2, None), (3, " \n"), (4, "plain  text\n"), (4, "again"),
            (5, "é " * 40), (None, "x " * 24)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int")
    found = {(r.doc_id, r.collapsed): [tuple(x) for x in r.runs] for r in periodic_runs(docs).collect()}
    assert found == {(1, "so it goes la la li lo end"): [(3, 32, 4)], (2, ""): [], (3, ""): [],
                     (4, "plain text"): [], (4, "again"): [], (5, "é"): [(0, 40, 1)], (None, "x"): [(0, 24, 1)]}
    assert periodic_runs(docs.limit(0)).count() == 0


def test_report_names_the_run_with_most_periods(spark):
    runs = [(0, 30, 10), (40, 31, 5), (90, 62, 10)]
    found = spark.createDataFrame([(1, runs, "a"), (2, [], "")],
                                  "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    first, second = sorted(map(tuple, run_report(found).collect()))
    text = "".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()
    assert first == (1, 3, 40, 31, 5, 6200, sha256(text).hexdigest(), sha256(b"a").hexdigest())
    assert second == (2, 0, None, None, None, None, sha256(b"").hexdigest(), sha256(b"").hexdigest())
