"""Turn the raw documents into a training mix.

Each stage is a function of ``(spark, docs, data_dir)`` that works on all rows the stage
before has kept. What it returns is written as Parquet before the next stage reads it, so a
stage that is lost starts from stored rows. All stages but the last return the columns of the
documents; the last adds how many words the mix takes of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import leaks, mixing, near_duplicates, secrets, toxicity
from wardflow.llm.common import saved, word_count
from wardflow.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the texts that are more likely clean than toxic."""
    chain = toxicity.train_chain(docs, read_table(spark, data_dir, "labels"))
    return toxicity.without_toxic(docs, chain)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of every group of near duplicates keep the text with the least id."""
    classes = near_duplicates.similarity_classes(docs)
    others = saved(classes.where(F.col("class_id") != F.col("doc_id")).select("doc_id"), "duplicates")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the texts that give away an item of the benchmark."""
    found = leaks.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    leaking = saved(found.select("doc_id").distinct(), "leaking")
    return docs.join(leaking, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and the like in the texts; every text stays."""
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    found = secrets.scan(rows, secrets.train_models(docs))
    text = secrets.masked(F.col("text"), F.concat("base_spans", "random_spans"))
    return (found.select("row.*", text.alias("masked_text"))
            .withColumns({"text": F.col("masked_text"), "n_chars": F.length("masked_text").cast("long")})
            .select(docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep what the mix takes, with ``taken``, the words it uses of each text."""
    sizes = saved(docs.select("source", word_count(F.col("text")).alias("size"))
                  .groupBy("source").agg(F.sum("size").alias("size")), "source_sizes")
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       F.struct(*docs.columns).alias("row"))
    mixed = mixing.mix(rows, mixing.source_targets(sizes))
    return mixed.where(F.col("taken") > 0).select("row.*", "taken")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("benchmark_leaks", drop_leaks),
    ("secrets", mask_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix of all documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
