"""Publish the reporting tables as whole releases, and hand on what changed between two."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators.history import accepted_changes, latest_deliveries
from wardflow.operators.marts import encounter_master, observation_analytics, patient_snapshot
from wardflow.plans.core import stored_clean
from wardflow.plans.layers import DEFAULT_AS_OF
from wardflow.resources import CONDITION, ENCOUNTER, OBSERVATION, PATIENT, SPECS
from wardflow.session import new_run_dir
from wardflow.sources.releases import Releases
from wardflow.sources.tables import Warehouse

DEFAULT_CUTOFF = _dt.datetime(2026, 11, 1)


def reporting_tables(changes: dict[str, DataFrame], as_of: _dt.date | str = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The three reporting tables from the clean change feeds of all types.

    They need current versions only, so no history is built: the last version of each resource
    comes from one aggregate.
    """
    now = {name: latest_deliveries(accepted_changes(changes[name]), spec.key,
                                   [c for c in spec.flat_columns if c != spec.key])
           for name, spec in SPECS.items()}
    patients, encounters, conditions, observations = (
        now[spec.name] for spec in (PATIENT, ENCOUNTER, CONDITION, OBSERVATION))
    return {"gold_patient_current_snapshot": patient_snapshot(patients, as_of),
            "gold_clinical_encounter_master": encounter_master(encounters, patients, conditions),
            "gold_observation_analytics": observation_analytics(observations, patients)}


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows of ``after`` that are new or differ from those of ``before`` with the same key.

    ``change`` is ``added`` or ``changed``, and ``changed_columns`` names the columns that differ,
    two NULLs being equal. Both tables have one row per key.
    """
    values = [c for c in after.columns if c != key]
    earlier = before.select(F.col(key).alias("_key"), F.struct(*values).alias("_earlier"))
    joined = after.join(earlier, F.col(key) == F.col("_key"), "left")
    added = F.col("_key").isNull()
    differing = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col("_earlier")[c]), F.lit(c)) for c in values]))
    return (joined.withColumn("changed_columns", F.when(added, F.array().cast("array<string>")).otherwise(differing))
            .where(added | (F.size("changed_columns") > 0))
            .select(key, F.when(added, "added").otherwise("changed").alias("change"), "changed_columns", *values))


def publish_reports(changes: dict[str, DataFrame], releases: Releases,
                    as_of: _dt.date | str = DEFAULT_AS_OF) -> int:
    """Build the reporting tables and publish them together; returns the release's number."""
    return releases.publish(reporting_tables(changes, as_of))


def gold_release_delta(spark: SparkSession, data_dir: str,
                       cutoff: _dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Observation rows that a release of all records adds to or changes in one of earlier records.

    The first release knows what had landed before ``cutoff`` (UTC).
    """
    warehouse = Warehouse.fresh(spark, "gold_releases")
    changes = {name: stored_clean(spark, data_dir, spec, warehouse, rescued=False) for name, spec in SPECS.items()}
    landed = F.lit(cutoff.isoformat(" ")).cast("timestamp")
    releases = Releases(spark, new_run_dir(spark, "releases"))
    first = publish_reports({name: df.where(F.col("_modified_at") < landed) for name, df in changes.items()}, releases)
    second = publish_reports(changes, releases)
    table = "gold_observation_analytics"
    return changed_rows(releases.read(table, first), releases.read(table, second), OBSERVATION.key)
