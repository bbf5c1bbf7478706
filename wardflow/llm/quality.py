"""Quality of texts by weak supervision: rules vote, and their agreement weighs them.

Each rule looks at one property of a text and votes good, bad or not at all. Which
rules to believe is not set by hand: expectation-maximisation estimates, from how the
votes go together over all texts, how often each rule votes which way on good and on bad
texts. A text's votes then give the probability that it is good.

Only the number of texts per combination of votes leaves the executors. There are at
most three to the power of the number of rules of these, however many texts there are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.common import saved
from wardflow.session import read_table

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"
MIN_WORDS = 50
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
# What is believed of every rule before counting: votes for bad, none and for good among 20
# good and among 20 bad texts. A bad text usually has one fault and is sound otherwise.
GOOD_VOTES, BAD_VOTES = np.array([0.1, 5, 14.9]), np.array([4, 4, 12.0])
MORE_COUNTS = "n_lines long, n_letters long, n_upper long, n_marks long"


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words inside windows of ``width`` words that occur at least twice."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = end = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + width - max(i, end)
            end = i + width
    return covered


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` and ``MORE_COUNTS`` for one whole text."""
    text = text or ""
    words = text.encode().split()  # splits at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    letters = sum(map(len, words))
    plain = text.encode()
    upper = len(plain) - len(plain.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    lower = len(plain) - len(plain.translate(None, b"abcdefghijklmnopqrstuvwxyz"))
    marks = text.count("!") + text.count("?")
    return (len(words), len(text) - sum(map(text.count, SPACES)) if letters else 0,
            sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words),
            len(lines), upper + lower, upper, marks)


def count_texts(documents: DataFrame) -> DataFrame:
    """``doc_id`` with the counts of each text; a NULL text counts as an empty one."""
    names = [part.split()[0] for part in f"{COUNTS}, {MORE_COUNTS}".split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = pd.DataFrame([text_counts(t) for t in batch["text"]], columns=names,
                                  dtype="int64")
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), counts], axis=1)

    return documents.select("doc_id", "text").mapInPandas(
        run, f"doc_id long, {COUNTS}, {MORE_COUNTS}")


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """The rules: -1 for bad, 1 for good, 0 for no opinion."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    symbols, marks = F.col("n_symbols") / words, F.col("n_marks") / words
    mean = F.col("word_chars") / words
    upper = F.col("n_upper") / F.greatest("n_letters", F.lit(1))
    lines = F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))
    repeats = F.col("n_repeat_words") / words
    letters = F.col("n_letters") / chars
    return {
        "symbols": _vote(symbols > 0.1, symbols < 0.02),
        "capitals": _vote(upper > 0.3, upper < 0.15),
        "marks": _vote(marks > 0.2, marks < 0.05),
        "repeated_lines": _vote(lines > 0.3, (lines == 0) & (F.col("n_lines") > 1)),
        "repeated_words": _vote(repeats > 0.3, repeats < 0.1),
        "word_length": _vote((mean < 2.5) | (mean > 12), mean.between(3.5, 9)),
        "letters": _vote(letters < 0.6, letters > 0.8),
    }


def fit_rules(votes: np.ndarray, counts: np.ndarray, rounds: int = 200,
              tolerance: float = 1e-7) -> np.ndarray:
    """Log odds that each rule's vote adds for a good text: ``[rule, vote + 1]``, and the prior.

    ``votes`` has a row for each combination of votes and ``counts`` how many texts cast
    it. The last row of the result holds the prior log odds in its middle column. The
    prior votes are the starting point and stay in the counts: they fix which of the two
    classes is the good one, and keep all probabilities above zero.
    """
    n_rules = votes.shape[1]
    cast = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)
    weights = np.tile(np.log(GOOD_VOTES / BAD_VOTES), (n_rules, 1))
    prior = np.log(3.0)
    for _ in range(rounds):
        good = 1 / (1 + np.exp(-np.clip(prior + (cast * weights).sum(axis=(1, 2)), -50, 50)))
        sides = [np.einsum("p,prv->rv", counts * side, cast) + added
                 for side, added in ((good, GOOD_VOTES), (1 - good, BAD_VOTES))]
        chances = [side / side.sum(axis=1, keepdims=True) for side in sides]
        updated = np.log(chances[0]) - np.log(chances[1])
        prior = np.log((counts @ good + 1) / (counts @ (1 - good) + 1))
        moved, weights = np.abs(updated - weights).max(), updated
        if moved < tolerance:
            break
    return np.vstack([weights, [0.0, prior, 0.0]])


def judge(counted: DataFrame, keep_from: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``quality`` (the probability of a good text) and ``kept``.

    A text of fewer than 50 words, or with more than half of its words in repeated
    windows, fails outright. NULL and empty texts fail so. The rules are fitted on the
    texts that do not; with none of these, every text has failed.
    """
    rules = rule_votes()
    voted = counted.withColumns({f"_{name}": vote for name, vote in rules.items()}).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    names = [f"_{name}" for name in rules]
    patterns = voted.where(~F.col("base_failed")).groupBy(*names).count().collect()
    table = np.array([tuple(row) for row in patterns], dtype=float).reshape(-1, len(names) + 1)
    *weights, prior = fit_rules(table[:, :-1], table[:, -1])
    odds = F.lit(float(prior[1]))
    for name, (bad, none, good) in zip(names, weights):
        odds += (F.when(F.col(name) < 0, float(bad)).when(F.col(name) > 0, float(good))
                 .otherwise(float(none)))
    return (voted.withColumn("quality", 1 / (1 + F.exp(-odds)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= keep_from))
            .drop(*names))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, quality and the decision to keep, for every document."""
    counted = saved(count_texts(read_table(spark, data_dir, "documents")), "text_counts")
    return judge(counted).select("doc_id", *[part.split()[0] for part in COUNTS.split(", ")],
                                 "base_failed", "kept", "quality")
