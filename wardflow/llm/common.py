"""Helpers the training-text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.session import new_run_dir

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared checkpoint folder and read it back.

    Later steps start from the stored rows, so a lost executor costs no more than
    the step that was running, and nothing is computed twice.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def is_drawn(key: str, rows: int, sample: int) -> Column:
    """Whether a row belongs to a sample of about ``sample`` of ``rows``, by a hash of its key.

    40 bits decide, so some are drawn from tables of up to a trillion times the sample. Tables
    with fewer rows than the sample are drawn whole.
    """
    draw = F.shiftrightunsigned(F.xxhash64(key), 24).cast("double")
    return draw * F.lit(float(rows)) < F.lit(float(sample) * 2 ** 40)
