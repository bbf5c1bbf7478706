"""Numbering rows in a global order without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.session import new_run_dir


def with_positions(df: DataFrame, order_by: list[Column], name: str = "position",
                   partitions: int | None = None) -> DataFrame:
    """Add ``name``, the 0-based place of each row in the given order.

    Rows are dealt into ranges and written once together with their range, because a
    range partitioning is drawn from a sample and a second evaluation could deal
    differently. A row's place is the size of the ranges before its own plus its place
    inside it. Equal rows get different places, in no fixed order.
    """
    spark = df.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = f"{new_run_dir(spark, 'positions')}/ranges"
    (df.repartitionByRange(partitions, *order_by)
     .withColumn("_range", F.spark_partition_id()).write.parquet(path))
    dealt = spark.read.parquet(path)
    sizes = dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_range", (F.sum("_size").over(Window.orderBy("_range"))
                                      - F.col("_size")).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order_by)) - 1
    return (dealt.join(F.broadcast(offsets), "_range").withColumn(name, F.col("_offset") + place)
            .drop("_range", "_offset"))
