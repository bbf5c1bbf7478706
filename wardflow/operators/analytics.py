"""Reusable analytic building blocks that stay distributed at any group size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_join_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for key in keys:
        cond = cond & left[key].eqNullSafe(right[key])
    return cond


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``keys, value, n`` with cumulative counts ``below`` and ``upto`` per group.

    Pre-aggregating to distinct values first keeps each group's window as small
    as its number of distinct values, not its number of rows.
    """
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    ordered = Window.partitionBy(*keys).orderBy(value)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (counted.withColumn("upto", F.sum("n").over(running))
            .withColumn("below", F.col("upto") - F.col("n"))
            .withColumn("total", F.sum("n").over(Window.partitionBy(*keys))))


def value_at_rank(counts: DataFrame, keys: Sequence[str], value: str, rank: Column,
                  name: str) -> DataFrame:
    """The value at 1-based ``rank`` (an expression of ``total``) in each group."""
    return (counts.where((F.col("below") < rank) & (rank <= F.col("upto")))
            .select(*keys, F.col(value).alias(name)))


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str,
                 lower: bool = False) -> DataFrame:
    """Exact median per group from value counts.

    ``lower`` picks the value at position ceil(n/2); otherwise the mean of the two
    middle values when n is even.
    """
    counts = value_counts(df, keys, value)
    low_rank = F.ceil(F.col("total") / 2)
    high_rank = F.floor(F.col("total") / 2) + 1
    low = value_at_rank(counts, keys, value, low_rank, "_low")
    if lower:
        return low.withColumnRenamed("_low", name)
    high = value_at_rank(counts, keys, value, F.when(F.col("total") % 2 == 0, high_rank)
                         .otherwise(low_rank), "_high")
    return (low.join(high, null_safe_join_condition(low, high, keys), "inner")
            .select(*[low[k] for k in keys],
                    ((F.col("_low") + F.col("_high")) / 2).cast("double").alias(name)))


def sessionize(df: DataFrame, key: str, start: str, end: str, order: Sequence[str],
               gap_seconds: int) -> DataFrame:
    """Number runs of rows per key: a row opens a new run when it starts more than
    ``gap_seconds`` after the greatest end of all earlier rows (gaps and islands)."""
    ordered = Window.partitionBy(key).orderBy(*order)
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    prior_end = F.max(end).over(earlier)
    opens = (prior_end.isNull()
             | (F.unix_micros(start) > F.unix_micros(prior_end) + F.lit(gap_seconds * 1_000_000)))
    return (df.withColumn("_opens", F.when(opens, 1).otherwise(0))
            .withColumn("run_no", F.sum("_opens").over(
                ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
            .drop("_opens"))
