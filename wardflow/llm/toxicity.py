"""Judge texts by a chain of linear classifiers, one for each labelled category.

The categories are predicted in order. Each model sees the words of a text and the
probabilities of the categories before its own, so what tends to occur together helps. In
training these probabilities come from models that did not see the text (five folds); else
later models would trust them more than new texts deserve.

The chain is fitted on a bounded sample of the labelled texts; all texts are judged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.common import is_drawn, saved
from wardflow.session import read_table

SAMPLE = 12_000
FOLDS = 5
FEATURES = 2_000
LEAST_TEXTS = 5
LEAST_SIGMA = 5.0
NEVER = -30.0  # odds of a category that no labelled text tells anything about
STEM = 5
LETTERS = regex.compile(r"\p{L}+")
# Categories of the labels table, in the order of the chain.
CATEGORIES = {"unfit": "quality = 0", "toxic": "toxic = 1"}


def text_features(text: str | None) -> set[str]:
    """Distinct words, beginnings of longer words, and marks of how the text is written."""
    text = text or ""
    words = set(LETTERS.findall(text.lower()))
    features = words | {w[:STEM] + "*" for w in words if len(w) > STEM}
    size = len(text) + 1
    if sum(map(text.count, "#*$%&|<>!")) > 0.03 * size:
        features.add("(symbols)")
    if len(text[:2000]) < 300:
        features.add("(short)")
    if 2 * len(words) < text.count(" "):
        features.add("(repeats)")
    return features


class Chain(NamedTuple):
    """Fitted models: ``weights[category]`` for each feature, then for earlier categories, then 1."""

    names: list[str]
    features: dict[str, int]
    weights: np.ndarray

    def probabilities(self, text: str | None) -> list[float]:
        at = [self.features[f] for f in text_features(text) & self.features.keys()]
        found: list[float] = []
        for weights in self.weights:
            earlier = weights[len(self.features):len(self.features) + len(found)]
            found.append(float(_chance(weights[at].sum() + earlier @ found + weights[-1])))
        return found


def _chance(odds):
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_linear(row: np.ndarray, feature: np.ndarray, n_features: int, dense: np.ndarray,
               label: np.ndarray, rounds: int = 200, shrink: float = 3e-4) -> np.ndarray:
    """Logistic regression on sparse 0/1 features (``row`` has ``feature``) and dense columns."""
    x = np.zeros(n_features + dense.shape[1])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, rounds + 1):  # Adam, on all rows at once
        odds = np.bincount(row, x[feature], len(label)) + dense @ x[n_features:]
        wrong = (_chance(odds) - label) / len(label)
        slope = np.concatenate([np.bincount(feature, wrong[row], n_features), wrong @ dense]) + shrink * x
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        x -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return x


def fit_chain(row: np.ndarray, feature: np.ndarray, n_features: int, labels: np.ndarray,
              folds: np.ndarray) -> np.ndarray:
    """Weights of the chain; earlier categories enter as predicted out of fold."""
    n, width = labels.shape
    weights = np.zeros((width, n_features + width))
    earlier = np.zeros((n, 0))
    for category in range(width):
        dense = np.column_stack([earlier, np.ones(n)])
        label, unseen = labels[:, category], np.zeros(n)
        for fold in range(FOLDS):
            train = folds != fold
            own = train[row]
            place = np.cumsum(train) - 1
            x = fit_linear(place[row[own]], feature[own], n_features, dense[train], label[train])
            odds = np.bincount(row, x[feature], n) + dense @ x[n_features:]
            unseen[~train] = _chance(odds)[~train]
        x = fit_linear(row, feature, n_features, dense, label)
        weights[category, :n_features + category] = x[:-1]
        weights[category, -1] = x[-1]
        earlier = np.column_stack([earlier, unseen])
    return weights


def train_chain(documents: DataFrame, labels: DataFrame, categories: dict[str, str] | None = None,
                sample: int = SAMPLE) -> Chain:
    """Fit the chain on about ``sample`` labelled texts, drawn by a hash of ``doc_id``.

    ``labels`` has ``doc_id``, once for each text, and what the conditions name.
    ``categories`` has an SQL condition for each. Features are what occurs in at least five
    texts and speaks for some category well beyond chance. A missing label counts as no.
    Without labelled texts nothing speaks against any text, and every probability is next to 0.
    """
    categories = categories or CATEGORIES
    names = list(categories)
    flags = [F.coalesce(F.expr(c), F.lit(False)).cast("int").alias(name) for name, c in categories.items()]
    drawn = (labels.where(is_drawn("doc_id", labels.count(), sample))
             .select("doc_id", *flags).dropDuplicates(["doc_id"]))
    # The sample is bounded, so the texts need not move to be joined with it.
    texts = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["found"] = [sorted(text_features(t)) for t in batch["text"]]
            yield batch.drop(columns="text")

    kinds = ", ".join(f"{name} int" for name in names)
    texts = saved(texts.select("doc_id", *names, "text").mapInPandas(
        run, f"doc_id long, {kinds}, found array<string>"), "labelled_features")
    rows = texts.select("doc_id", *names).orderBy("doc_id").toPandas()
    n, truth = len(rows), rows[names].to_numpy(float)
    one = texts.select("doc_id", *names, F.explode("found").alias("feature"))
    counted = one.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in names])
    rates = ((truth.sum(axis=0) + 1) / (n + 2)).tolist()
    sigma = F.greatest(F.lit(0.0), *[
        (F.col(c) - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate))
        for c, rate in zip(names, rates)])
    chosen = [r[0] for r in counted.where((F.col("n") >= LEAST_TEXTS) & (sigma >= LEAST_SIGMA))
              .orderBy(sigma.desc(), "feature").limit(FEATURES).select("feature").collect()]
    features = {f: i for i, f in enumerate(chosen)}
    numbered = documents.sparkSession.createDataFrame(list(features.items()), "feature string, at int")
    cells = one.join(F.broadcast(numbered), "feature").select("doc_id", "at").toPandas()
    cells = cells.sort_values(["doc_id", "at"])
    row = np.searchsorted(rows["doc_id"].to_numpy(), cells["doc_id"].to_numpy())
    if not n:
        weights = np.zeros((len(names), len(features) + len(names)))
        weights[:, -1] = NEVER
        return Chain(names, features, weights)
    folds = np.arange(n) % FOLDS
    return Chain(names, features, fit_chain(row, cells["at"].to_numpy(), len(features), truth, folds))


def judge_texts(documents: DataFrame, chain: Chain) -> DataFrame:
    """``doc_id`` and the probability of each category, for every row with ``doc_id, text``.

    NULL and empty texts are judged as texts without words.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chances = pd.DataFrame([chain.probabilities(t) for t in batch["text"]],
                                   columns=chain.names, dtype=float)
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), chances], axis=1)

    kinds = ", ".join(f"{name} double" for name in chain.names)
    return documents.select("doc_id", "text").mapInPandas(run, f"doc_id long, {kinds}")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that a document is toxic, and whether it can stay."""
    documents = read_table(spark, data_dir, "documents")
    chain = train_chain(documents, read_table(spark, data_dir, "labels"))
    return judge_texts(documents, chain).withColumn("kept", F.col("toxic") < 0.5)


def without_toxic(documents: DataFrame, chain: Chain, category: str = "toxic",
                  most: float = 0.5) -> DataFrame:
    """The rows whose text has ``category`` with a probability below ``most``, unchanged."""
    at = chain.names.index(category)

    @F.pandas_udf("double")
    def chance(texts: pd.Series) -> pd.Series:
        return pd.Series([chain.probabilities(t)[at] for t in texts], dtype=float)

    return documents.where(chance("text") < most)
