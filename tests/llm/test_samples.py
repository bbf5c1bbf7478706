"""Samples are drawn at any table size, and missing labels empty no corpus."""

from pyspark.sql import functions as F

from wardflow.llm.common import is_drawn
from wardflow.llm.toxicity import train_chain, without_toxic


def test_samples_keep_their_size_in_tables_of_any_size(spark):
    ids = spark.range(200_000)
    assert ids.where(is_drawn("id", 200_000, 200_000)).count() == 200_000
    assert ids.where(is_drawn("id", 50, 200)).count() == 200_000
    assert 700 < ids.where(is_drawn("id", 200_000, 1_000)).count() < 1_300
    # The same share of a table too large to build here.
    draw = F.shiftrightunsigned(F.xxhash64("id"), 24)
    lowest = ids.orderBy(draw).limit(1)
    assert lowest.where(is_drawn("id", 10**15, 10**11)).count() == 1


def test_nothing_is_rejected_without_labels(spark):
    docs = spark.createDataFrame([(i, f"clean text {i}") for i in range(9)] + [(9, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert without_toxic(docs, train_chain(docs, labels)).count() == 10
