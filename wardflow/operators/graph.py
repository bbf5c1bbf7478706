"""Connected components of records linked through shared keys.

Records and keys form a bipartite graph (a record links to each of its keys),
so a key shared by many records adds one edge per record instead of one per
pair. In each round every record takes the least label among its keys' records
(two grouped minimums) and then the label of the record its own label names. The
second step doubles the distance a label has come, so the rounds grow with the
logarithm of the longest chain. Every round's labels are written out to cut the
lineage, and rounds go on until nothing changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.session import new_run_dir


def connected_components(spark: SparkSession, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label every node with the least node id of its component.

    ``nodes`` has ``id``; ``links`` has ``id`` and ``key`` (records sharing a key
    are linked). Returns ``id, component``.
    """
    scratch = new_run_dir(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    links = stored(links.select("id", "key").distinct(), "links")
    labels = nodes.select("id").distinct().withColumn("component", F.col("id"))
    changed, round_no = True, 0
    while changed:
        key_labels = (links.join(labels, "id").groupBy("key")
                      .agg(F.min("component").alias("key_component")))
        offered = (links.join(key_labels, "key").groupBy("id")
                   .agg(F.min("key_component").alias("offered")))
        hooked = stored(labels.join(offered, "id", "left").select(
            "id", F.col("component").alias("_was"),
            F.least("component", F.coalesce("offered", "component")).alias("component")),
            f"hooked_{round_no}")
        named = hooked.select(F.col("id").alias("component"), F.col("component").alias("_next"))
        labels = stored(hooked.join(named, "component", "left").select(
            "id", F.coalesce("_next", "component").alias("component"),
            (F.coalesce("_next", "component") < F.col("_was")).alias("_changed")),
            f"labels_{round_no}")
        changed = bool(labels.where("_changed").limit(1).count())
        labels = labels.drop("_changed")
        round_no += 1
    return labels
