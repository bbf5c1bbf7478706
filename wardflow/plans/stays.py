"""Encounters as a star schema, the fan-out of the encounter master, and delivered units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.scalars import length_of_stay_days, reference_id
from wardflow.operators.history import END, START, with_version_at
from wardflow.plans.layers import Layers
from wardflow.resources import CONDITION, ENCOUNTER, OBSERVATION, PATIENT
from wardflow.sources.tables import Warehouse


def encounter_condition_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows each current encounter has in the encounter master, and how many repeat."""
    layers = Layers(spark, data_dir, rescued=False)
    # Equal conditions are counted together first, so a much-referenced id stays small.
    content = (layers.current(CONDITION)
               .groupBy(reference_id("encounter_reference").alias("encounter_id"),
                        "condition_name", "clinical_status", "severity")
               .agg(F.count(F.lit(1)).alias("_copies")))
    counted = content.groupBy("encounter_id").agg(F.sum("_copies").alias("conditions"),
                                                  F.count(F.lit(1)).alias("_different"))
    conditions = F.coalesce("conditions", F.lit(0)).cast("bigint")
    return (layers.current(ENCOUNTER).select("encounter_id", "encounter_class")
            .join(counted, "encounter_id", "left")
            .select("encounter_id", "encounter_class", conditions.alias("conditions"),
                    F.greatest(conditions, F.lit(1)).cast("bigint").alias("master_rows"),
                    (conditions - F.coalesce("_different", F.lit(0))).cast("bigint")
                    .alias("repeated_rows")))


def encounter_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fact row per encounter, tied to the patient version valid at admission.

    Writes ``dim_patient``, ``dim_condition``, ``bridge_encounter_condition`` and
    ``fact_encounter``, and returns the last. Encounters admitted before the patient's
    first version, or at an unknown time, refer to that first version.
    """
    layers, warehouse = Layers(spark, data_dir), Warehouse.fresh(spark, "encounter_star_schema")
    versions = warehouse.overwrite(layers.history(PATIENT), "dim_patient",
                                   comment="One row per version of a patient.")
    conditions = warehouse.overwrite(layers.current(CONDITION), "dim_condition",
                                     comment="One row per current condition.")
    facts_only = Layers(spark, data_dir, rescued=False)
    encounters = facts_only.current(ENCOUNTER)
    bridge = warehouse.overwrite(
        conditions.select(reference_id("encounter_reference").alias("encounter_id"), "condition_id")
        .join(encounters.select("encounter_id"), "encounter_id", "left_semi"),
        "bridge_encounter_condition", comment="The conditions of each encounter.")

    first = versions.groupBy("patient_id").agg(F.min(START).alias("_first"))
    n_conditions = bridge.groupBy("encounter_id").agg(F.count(F.lit(1)).alias("conditions"))
    n_observations = (facts_only.current(OBSERVATION)
                      .groupBy(reference_id("encounter_reference").alias("encounter_id"))
                      .agg(F.count(F.lit(1)).alias("observations")))
    admitted = encounters.drop(START, END).withColumn("patient_id", reference_id("patient_reference"))
    facts = (with_version_at(admitted, "patient_id", "admission_time", versions, "patient_id", [START])
             .join(first, "patient_id", "left")
             .join(n_conditions, "encounter_id", "left").join(n_observations, "encounter_id", "left")
             .select("encounter_id", "patient_id",
                     F.coalesce(START, "_first").alias("patient_valid_from"),
                     reference_id("practitioner_reference").alias("practitioner_id"),
                     "encounter_class", F.to_date("admission_time").alias("admission_date"),
                     F.to_date("discharge_time").alias("discharge_date"),
                     length_of_stay_days("admission_time", "discharge_time").alias("length_of_stay_days"),
                     F.coalesce("conditions", F.lit(0)).cast("bigint").alias("conditions"),
                     F.coalesce("observations", F.lit(0)).cast("bigint").alias("observations")))
    facts = warehouse.overwrite(facts, "fact_encounter", comment="One row per current encounter.")
    known = versions.select("patient_id", F.col(START).alias("patient_valid_from"))
    lost = facts.where(F.col("patient_valid_from").isNotNull()).join(
        known, ["patient_id", "patient_valid_from"], "left_anti").count()
    if lost:
        raise ValueError(f"{lost} encounters refer to patient versions that dim_patient lacks")
    return facts


def observation_unit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which units the values of each observation name came in, and their range per unit."""
    rescued = F.from_json("_rescued_data", "map<string,string>")
    delivered = (Layers(spark, data_dir).current(OBSERVATION)
                 .select("observation_name", "value_numeric",
                         F.try_element_at(rescued, F.lit("valueQuantity.unit")).alias("unit"))
                 .where(F.col("unit").isNotNull() | F.col("value_numeric").isNotNull()))
    return (delivered.groupBy("observation_name", "unit").agg(
                F.count(F.lit(1)).alias("observations"),
                F.count("value_numeric").alias("numeric_values"),
                F.min("value_numeric").alias("min_value"), F.avg("value_numeric").alias("mean_value"),
                F.max("value_numeric").alias("max_value"))
            .withColumn("units_of_name", F.count("unit").over(Window.partitionBy("observation_name"))))
