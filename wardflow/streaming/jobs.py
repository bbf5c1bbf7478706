"""Streaming jobs over landed records, each run until the available input is consumed.

A job reads record files from a folder as a stream (``file_glob`` picks the
files; ``max_files_per_trigger`` sets the micro-batch size) and keeps its
checkpoint and tables under ``root``. Running a job again with the same
``root`` resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.resources import ENCOUNTER, OBSERVATION, PATIENT, ResourceSpec
from wardflow.session import new_run_dir, prepare
from wardflow.streaming.upkeep import (
    FirstArrivalDedup,
    HistoryUpkeep,
    hourly_partials,
    merge_hourly,
    merge_open,
    open_partials,
    run_upkeep,
)


def history_stream(spark: SparkSession, feed_dir: str, spec: ResourceSpec, root: str | None = None,
                   file_glob: str | None = None, max_files_per_trigger: int | None = None,
                   derived=(), rescued: bool = True) -> HistoryUpkeep:
    """Run a history upkeep stream over ``feed_dir`` and return its handler."""
    prepare(spark)
    root = root or new_run_dir(spark, f"{spec.silver_table}_stream")
    upkeep = HistoryUpkeep(spark, spec, root, derived=derived, rescued=rescued)
    run_upkeep(spark, upkeep, feed_dir, file_glob or f"{spec.records_table}.parquet",
               f"{root}/checkpoint", max_files_per_trigger)
    return upkeep


def silver_patient_stream_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient history kept current from the stream of landed patient records."""
    return history_stream(spark, data_dir, PATIENT).history()


def silver_observation_stream_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation history kept current from the stream of landed observation records."""
    return history_stream(spark, data_dir, OBSERVATION).history()


def vital_sign_hourly_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rollup of current observation values, corrected as amendments and late files land."""
    upkeep = history_stream(spark, data_dir, OBSERVATION, derived=(("hourly", hourly_partials),), rescued=False)
    return merge_hourly(upkeep.derived_rows("hourly"))


def open_encounters_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters whose current version is in progress, per class."""
    upkeep = history_stream(spark, data_dir, ENCOUNTER, derived=(("open", open_partials),), rescued=False)
    return merge_open(upkeep.derived_rows("open"))


def dedup_stream(spark: SparkSession, feed_dir: str, spec: ResourceSpec = OBSERVATION,
                 root: str | None = None, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> FirstArrivalDedup:
    prepare(spark)
    root = root or new_run_dir(spark, f"{spec.lower}_dedup_stream")
    dedup = FirstArrivalDedup(spark, spec, root)
    run_upkeep(spark, dedup, feed_dir, file_glob or f"{spec.records_table}.parquet",
               f"{root}/checkpoint", max_files_per_trigger)
    return dedup


def observation_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each observation version once, as it first arrived."""
    return dedup_stream(spark, data_dir).output()
