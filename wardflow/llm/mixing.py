"""Mix sources to target weights: how much of every document a training mix takes.

Each source gets a share of all words by its weight, but never more than a fixed
number of repeats of itself; what a capped source cannot use goes to the others.
Inside a source, documents are taken in the order of a random key derived from
their id until the budget is spent to the word.

The order is cut into buckets of the key range, so the running total of a source of
any size is a total per bucket plus a running total inside one small bucket: no
source is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.common import saved, word_count
from wardflow.operators.ordering import with_positions
from wardflow.session import read_table

WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
BUCKET_ROWS = 20_000
KEY_BITS = 31


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Target words per source: ``source, source_size, target`` from ``source, size`` rows.

    Sources take the weights in turn, by name in code point order with NULL last. A
    target above ``max_epochs`` times its source is cut to that, and the excess is
    shared again by weight until no target is above. An empty source gets 0.
    """
    totals = with_positions(sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
                            [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("place") % len(weights) + 1).cast("int"))
    totals = saved(totals.withColumn("weight", weight)
                   .withColumn("most", F.col("source_size") * F.lit(float(max_epochs))),
                   "source_totals")
    level, capped = None, -1
    while True:
        # Words per unit of weight that the sources below their cap share.
        above = F.lit(False) if level is None else F.col("weight") * level > F.col("most")
        state = totals.agg(
            F.sum("source_size").alias("words"), F.sum(F.when(above, F.col("most"))).alias("fixed"),
            F.sum(F.when(~above, F.col("weight"))).alias("open"),
            F.count(F.when(above, 1)).alias("capped")).first()
        if state["capped"] == capped or not state["open"]:
            break
        capped = state["capped"]
        level = (float(state["words"]) - (state["fixed"] or 0.0)) / state["open"]
    target = F.least(F.col("weight") * F.lit(level or 0.0), F.col("most"))
    return totals.select("source", "source_size", target.alias("target"))


def mix(documents: DataFrame, targets: DataFrame, seed: int = 17,
        bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add ``source_size, target, taken`` to rows that have ``doc_id, source, size``.

    ``taken`` counts the words of a document that the mix uses, repeats included: whole
    epochs of its source, then as much of one more epoch as the budget leaves. The
    document on the edge is taken in part, so a source takes exactly its target, rounded
    to whole words. Other columns pass through. The same rows always give the same mix;
    equal rows are each taken on their own. An empty table gives an empty one.
    """
    rows = documents.count()
    buckets = max(1, -(-rows // bucket_rows))
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - KEY_BITS)
    keyed = (documents.withColumn("_mix_key", key)
             .withColumn("_mix_bucket", F.expr(f"_mix_key * {buckets}L div {1 << KEY_BITS}L")))
    by_source = Window.partitionBy("_src").orderBy("_bucket")
    offsets = (keyed.groupBy(F.col("source").alias("_src"), F.col("_mix_bucket").alias("_bucket"))
               .agg(F.sum("size").alias("_words"))
               .withColumn("_before", F.sum("_words").over(by_source) - F.col("_words")))
    plan = (offsets.join(targets.withColumnRenamed("source", "_name"),
                         F.col("_src").eqNullSafe(F.col("_name")))
            .withColumn("_budget", F.round("target").cast("long"))
            .select("_src", "_bucket", "_before", "source_size", "target",
                    F.expr("coalesce(_budget div nullif(source_size, 0), 0)").alias("_epochs"),
                    F.expr("coalesce(_budget % nullif(source_size, 0), 0)").alias("_rest")))
    inside = (Window.partitionBy("source", "_mix_bucket").orderBy("_mix_key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    start = F.col("_before") + F.sum("size").over(inside) - F.col("size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("_rest") - start))
    return (keyed.join(plan, F.col("source").eqNullSafe(F.col("_src"))
                       & (F.col("_mix_bucket") == F.col("_bucket")))
            .withColumn("taken", F.col("_epochs") * F.col("size") + part)
            .select(*documents.columns, "source_size", "target", "taken"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the training mix takes of every document."""
    documents = read_table(spark, data_dir, "documents")
    sized = saved(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")),
                  "document_sizes")
    return mix(sized, source_targets(sized)).select(
        "doc_id", "size", "source_size", "target", "taken")
