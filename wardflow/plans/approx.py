"""Approximate statistics with stated error bounds, and identity clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.scalars import length_of_stay_days, reference_id, usable_id
from wardflow.operators.graph import connected_components
from wardflow.operators.history import current_versions
from wardflow.operators.sketches import merge_summaries, misra_gries_summary
from wardflow.plans.layers import Layers
from wardflow.resources import CONDITION, ENCOUNTER, OBSERVATION, PATIENT

# Rank error of percentile_approx is at most n / accuracy; 1000 keeps it at 0.1%
# of the group, ten times inside the 1% the reports promise.
PERCENTILE_ACCURACY = 1000
# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Misra-Gries counters: estimates fall short by at most N / (k + 1) = 0.25% of N.
HEAVY_HITTER_COUNTERS = 399
HEAVY_HITTER_SHARE = 0.01
HEAVY_HITTER_REPORT_SHARE = 0.0075


def los_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of length of stay per class."""
    stays = (current_versions(Layers(spark, data_dir, rescued=False).history(ENCOUNTER))
             .withColumn("los", length_of_stay_days("admission_time", "discharge_time"))
             .where(F.col("los").isNotNull()))
    q = F.percentile_approx("los", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (stays.groupBy("encounter_class")
            .agg(F.count(F.lit(1)).alias("stays"), q.alias("_q"))
            .select("encounter_class", "stays", *[F.col("_q")[i].cast("int").alias(n)
                                                  for i, n in enumerate(("p50", "p90", "p99"))]))


def observation_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of current numeric values per observation name."""
    values = (current_versions(Layers(spark, data_dir, rescued=False).history(OBSERVATION))
              .where(F.col("value_numeric").isNotNull()))
    q = F.percentile_approx("value_numeric", [0.25, 0.5, 0.75], PERCENTILE_ACCURACY)
    return (values.groupBy("observation_name")
            .agg(F.count(F.lit(1)).alias("values_count"), q.alias("_q"))
            .select("observation_name", "values_count",
                    *[F.col("_q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75"))]))


def distinct_patients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct patients observed per observation name and month."""
    observations = (current_versions(Layers(spark, data_dir, rescued=False).history(OBSERVATION))
                    .where(F.col("effective_timestamp").isNotNull())
                    .withColumn("_patient", usable_id(reference_id("patient_reference")))
                    .where(F.col("_patient").isNotNull()))
    return (observations.groupBy("observation_name",
                                 F.trunc(F.to_date("effective_timestamp"), "month").alias("month"))
            .agg(F.approx_count_distinct("_patient", DISTINCT_RSD).alias("patients_estimate")))


def condition_heavy_hitters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition names holding at least 1% of condition versions, from one bounded pass.

    Every name at or above 1% is reported; none below 0.5% can be, because a
    name is reported when its estimate, never above the true count and at most
    0.25% of N below it, reaches 0.75% of N.
    """
    versions = (Layers(spark, data_dir, rescued=False).history(CONDITION)
                .where(F.col("condition_name").isNotNull()))
    total = versions.agg(F.count(F.lit(1)).alias("_n")).withColumn("_k", F.lit(1))
    summary = merge_summaries(misra_gries_summary(versions, "condition_name", HEAVY_HITTER_COUNTERS),
                              HEAVY_HITTER_COUNTERS)
    joined = summary.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return (joined.where(F.col("count") >= F.lit(HEAVY_HITTER_REPORT_SHARE) * F.col("_n"))
            .select(F.col("item").alias("condition_name"),
                    F.col("count").cast("bigint").alias("count_estimate")))


def normalized(column: str):
    return F.lower(F.trim(F.col(column)))


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current patients grouped transitively by shared email or same name and birth date."""
    return identity_clusters(Layers(spark, data_dir, rescued=False).current(PATIENT))


def identity_clusters(current_patients: DataFrame) -> DataFrame:
    """``patient_id, cluster_id`` (the least id of the cluster) and ``cluster_size``."""
    patients = current_patients.select(
        F.col("patient_id").alias("id"), "primary_phone_or_email", "last_name", "first_name",
        "birth_date")
    email = normalized("primary_phone_or_email")
    by_email = (patients.where(F.col("primary_phone_or_email").contains("@"))
                .select("id", F.concat(F.lit("email:"), email).alias("key")))
    by_name = (patients.where(F.col("last_name").isNotNull() & F.col("first_name").isNotNull()
                              & F.col("birth_date").isNotNull())
               .select("id", F.to_json(F.array(normalized("last_name"), normalized("first_name"),
                                               F.col("birth_date").cast("string")))
                       .alias("key")))
    labels = connected_components(patients.sparkSession, patients.select("id"), by_email.unionByName(by_name))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("id").alias("patient_id"), F.col("component").alias("cluster_id"), "cluster_size")
