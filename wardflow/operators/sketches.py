"""Bounded-memory summaries.

Frequent items use the Misra-Gries summary: with ``k`` counters every estimate
is at most the true count and at least the true count minus N / (k + 1).
Summaries of different partitions merge with the same bound (sum the counters,
then subtract the (k+1)-th largest and keep what stays positive), so each task
summarises its own rows in bounded memory and only k counters per task are
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _reduce_counters(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most ``k`` counters: subtract the (k+1)-th largest count."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def misra_gries_summary(df: DataFrame, column: str, k: int) -> DataFrame:
    """Per-task Misra-Gries summaries (``item, count``) of a column's non-NULL values.

    Each Arrow batch is counted with pandas and folded into the task's summary,
    which never holds more than ``k`` counters between batches.
    """
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for batch in batches:
            counted = batch[column].dropna().value_counts()
            counters = _reduce_counters(counters.add(counted, fill_value=0).astype("int64"), k)
        yield pd.DataFrame({"item": counters.index.astype(str), "count": counters.values})

    return df.select(column).mapInPandas(summarise, "item string, count bigint")


def merge_summaries(summaries: DataFrame, k: int) -> DataFrame:
    """Merge per-task summaries into one of ``k`` counters.

    The cut is the least of the k + 1 largest sums, which every task narrows down for itself.
    """
    summed = summaries.groupBy("item").agg(F.sum("count").alias("count"))
    largest = summed.select("count").orderBy(F.col("count").desc()).limit(k + 1)
    cut = largest.agg(F.when(F.count(F.lit(1)) > k, F.min("count")).otherwise(0).alias("_cut"))
    return (summed.join(F.broadcast(cut), F.col("count") > F.col("_cut"))
            .select("item", (F.col("count") - F.col("_cut")).alias("count")))
