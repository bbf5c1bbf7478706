"""Jobs about persons: duplicate registrations, their merge, timelines and releases.

Counts are taken per referenced id before they are joined, and events are numbered by a
distributed sort, so one patient with much of the data does not have to fit one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.scalars import age_years, reference_id
from wardflow.operators.ordering import with_positions
from wardflow.plans.approx import identity_clusters, normalized
from wardflow.plans.layers import DEFAULT_AS_OF, Layers
from wardflow.resources import CONDITION, ENCOUNTER, OBSERVATION, PATIENT
from wardflow.sources.tables import Warehouse

PLACE = ("city", "state", "country", "postal_code")
OLDEST_AGE_SHOWN = 90


def patient_duplicate_merge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of ids in one identity cluster, with what links the two directly, if anything."""
    patients = Layers(spark, data_dir, rescued=False).current(PATIENT)
    named = F.col("last_name").isNotNull() & F.col("first_name").isNotNull() & F.col("birth_date").isNotNull()
    members = patients.select(
        "patient_id",
        F.when(F.col("primary_phone_or_email").contains("@"),
               normalized("primary_phone_or_email")).alias("email"),
        F.when(named, F.struct(normalized("last_name").alias("last_name"),
                               normalized("first_name").alias("first_name"),
                               "birth_date")).alias("person"))
    clustered = (identity_clusters(patients).where(F.col("cluster_size") > 1)
                 .select("patient_id", "cluster_id").join(members, "patient_id"))
    a, b = clustered.alias("a"), clustered.alias("b")
    person = F.when(F.col("a.person") == F.col("b.person"), F.col("a.person"))
    return (a.join(b, (F.col("a.cluster_id") == F.col("b.cluster_id"))
                   & (F.col("a.patient_id") < F.col("b.patient_id")))
            .select(F.col("a.patient_id").alias("patient_id_a"),
                    F.col("b.patient_id").alias("patient_id_b"), "a.cluster_id",
                    F.when(F.col("a.email") == F.col("b.email"), F.col("a.email")).alias("shared_email"),
                    person["last_name"].alias("shared_last_name"),
                    person["first_name"].alias("shared_first_name"),
                    person["birth_date"].alias("shared_birth_date")))


def _latest(value: Column, known: Column) -> Column:
    """The value of the member updated last among those where it is known; ties to the least id."""
    newest_first = F.struct(-F.unix_micros("updated_at"), F.col("patient_id"))
    return F.min_by(value, F.when(known, newest_first))


def merged_patient_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per person, with the clinical records of all ids the person has.

    The ids' mapping to the surviving one is written as table ``patient_merge_map``.
    """
    layers = Layers(spark, data_dir, rescued=False)
    patients = layers.current(PATIENT)
    merge_map = Warehouse.fresh(spark, "merged_patient_master").overwrite(
        identity_clusters(patients).select("patient_id", "cluster_id"), "patient_merge_map",
        comment="Surviving id of every current patient id.")
    members = patients.join(merge_map, "patient_id")
    for spec, name in ((ENCOUNTER, "encounters"), (CONDITION, "conditions"), (OBSERVATION, "observations")):
        owned = (layers.current(spec).groupBy(reference_id("patient_reference").alias("patient_id"))
                 .agg(F.count(F.lit(1)).alias(name)))
        members = members.join(owned, "patient_id", "left")
    place_known = reduce(Column.__or__, [F.col(c).isNotNull() for c in PLACE])
    own = ("last_name", "first_name", "birth_date", "gender", "primary_phone_or_email")
    merged = members.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("patients"),
        *[_latest(F.col(c), F.col(c).isNotNull()).alias(c) for c in own],
        _latest(F.struct(*PLACE), place_known).alias("_place"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("encounters", "conditions", "observations")])
    return merged.select("cluster_id", "patients", *own, *[f"_place.{c}" for c in PLACE],
                         "encounters", "conditions", "observations")


def patient_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """All dated events of each current patient, numbered in order of time."""
    layers = Layers(spark, data_dir, rescued=False)

    def events(spec, kind: str, time: str, description: str) -> DataFrame:
        return layers.current(spec).where(F.col(time).isNotNull()).select(
            reference_id("patient_reference").alias("patient_id"), F.col(time).alias("event_time"),
            F.lit(kind).alias("event_type"), F.col(spec.key).alias("resource_id"),
            F.col(description).alias("description"))

    found = reduce(DataFrame.unionByName, [
        events(ENCOUNTER, "admission", "admission_time", "encounter_class"),
        events(ENCOUNTER, "discharge", "discharge_time", "encounter_class"),
        events(CONDITION, "onset", "onset_time", "condition_name"),
        events(OBSERVATION, "observation", "effective_timestamp", "observation_name")])
    found = found.join(layers.current(PATIENT).select("patient_id"), "patient_id", "left_semi")
    order = [F.col(c) for c in ("patient_id", "event_time", "event_type", "resource_id")]
    placed = with_positions(found, order, "_place")
    first = placed.groupBy("patient_id").agg(F.min("_place").alias("_first"))
    return placed.join(first, "patient_id").select(
        "patient_id", (F.col("_place") - F.col("_first") + 1).cast("bigint").alias("event_no"),
        "event_time", "event_type", "resource_id", "description")
