"""The landing-to-gold jobs: bronze loads, clean views, silver histories and
the three reporting tables. Each job takes ``(spark, data_dir)`` and returns
the table it built.

Jobs that write tables accept a ``Warehouse``; without one they write into a
fresh warehouse under the checkpoint root, so a run never mixes with another.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators.bronze import bronze_rows, public_columns
from wardflow.operators.flatten import flatten
from wardflow.operators.history import (
    current_versions,
    frequent_keys,
    latest_deliveries,
    silver_history,
)
from wardflow.operators.marts import (
    encounter_master,
    observation_analytics,
    observation_components,
    patient_snapshot,
)
from wardflow.plans.crawl import MANIFEST_TABLE
from wardflow.plans.layers import DEFAULT_AS_OF, Layers
from wardflow.resources import (
    CONDITION,
    DEFAULT_BASE_URL,
    ENCOUNTER,
    OBSERVATION,
    PATIENT,
    ResourceSpec,
    spec_for,
)
from wardflow.session import prepare
from wardflow.sources.landing import landing_stream
from wardflow.sources.tables import Warehouse
from wardflow.streaming.ingest import (
    BATCH_COLUMN,
    BronzeLoader,
    record_stream,
    run_to_completion,
    write_batch_folder,
)

GOLD_COMMENTS = {
    "gold_patient_current_snapshot":
        "Current version of every patient with age in fractional years; "
        "inactive and deceased patients included.",
    "gold_clinical_encounter_master":
        "Each current encounter with its patient's current demographics and each "
        "current condition recorded against it, plus length of stay in days.",
    "gold_observation_analytics":
        "Every current observation with its patient's gender and birth date.",
}


def _spec(resource: ResourceSpec | str) -> ResourceSpec:
    return resource if isinstance(resource, ResourceSpec) else spec_for(resource)


# --- bronze -----------------------------------------------------------------

def load_bronze(stream: DataFrame, spec: ResourceSpec, warehouse: Warehouse,
                base_url: str = DEFAULT_BASE_URL,
                load_ts: _dt.datetime | str | None = None) -> DataFrame:
    """Append the records of ``stream`` not loaded before to the type's bronze table.

    Returns the whole table with its lineage columns; it is empty when nothing has landed.
    """
    spark = stream.sparkSession
    state = f"{warehouse.root}/_state/{spec.bronze_table}"
    loader = BronzeLoader(spark, spec, warehouse.path(spec.bronze_table), state, base_url, load_ts)
    columns = bronze_rows(spark.createDataFrame([], stream.schema), spec, dedup=False)
    warehouse.create(spec.bronze_table, columns.withColumn(BATCH_COLUMN, F.lit(0)).schema, BATCH_COLUMN,
                     comment=f"Raw {spec.name} resources with rescued drift and lineage.",
                     properties={"layer": "bronze"})
    run_to_completion(stream, loader, f"{state}/checkpoint")
    return warehouse.read_partitions(spec.bronze_table)


def bronze_from_landing(landing_root: str, resource: ResourceSpec | str,
                        warehouse: Warehouse) -> DataFrame:
    """Load the landed page files of a type that ``warehouse`` lists in its landing manifest."""
    spec = _spec(resource)
    stream = landing_stream(warehouse.spark, landing_root, spec.name, warehouse.read(MANIFEST_TABLE))
    return load_bronze(stream, spec, warehouse)


def bronze_ingest(spark: SparkSession, data_dir: str, resource: ResourceSpec | str,
                  warehouse: Warehouse | None = None, base_url: str = DEFAULT_BASE_URL,
                  load_ts: _dt.datetime | str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Load a type's landed records into its append-only bronze table.

    The records are consumed as a stream with a checkpoint, so a second run
    reads only record files it has not seen, and a stopped run resumes without
    loss or duplicates. Returns the whole bronze table.
    """
    prepare(spark)
    spec = _spec(resource)
    wh = warehouse or Warehouse.fresh(spark, spec.bronze_table)
    stream = record_stream(spark, data_dir, f"{spec.records_table}.parquet", max_files_per_trigger)
    return public_columns(load_bronze(stream, spec, wh, base_url, load_ts)).drop(BATCH_COLUMN)


def bronze_patient_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient records into ``bronze_patient``."""
    return bronze_ingest(spark, data_dir, PATIENT)


def bronze_encounter_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounter records into ``bronze_encounter``."""
    return bronze_ingest(spark, data_dir, ENCOUNTER)


def bronze_condition_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition records into ``bronze_condition``."""
    return bronze_ingest(spark, data_dir, CONDITION)


def bronze_observation_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation records into ``bronze_observation``."""
    return bronze_ingest(spark, data_dir, OBSERVATION)


# --- clean views --------------------------------------------------------------

def clean_view(spark: SparkSession, data_dir: str, resource: ResourceSpec | str) -> DataFrame:
    """The flat, typed change feed of one resource type."""
    return public_columns(Layers(spark, data_dir).clean(_spec(resource)))


def clean_from_bronze(resource: ResourceSpec | str, warehouse: Warehouse) -> DataFrame:
    """Read the stored bronze table as a stream and append what is new to its clean table.

    Call only after the bronze load is complete: a repeated bronze batch gets new files.
    """
    spec, spark = _spec(resource), warehouse.spark
    table = f"clean_{spec.lower}"
    bronze = warehouse.read(spec.bronze_table)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(flatten(batch, spec), warehouse.path(table), batch_id)

    warehouse.create(table, flatten(bronze, spec).withColumn(BATCH_COLUMN, F.lit(0)).schema, BATCH_COLUMN,
                     comment=f"Flat change feed of {spec.name} resources.",
                     properties={"layer": "silver"})
    stream = spark.readStream.schema(bronze.schema).parquet(warehouse.path(spec.bronze_table))
    run_to_completion(stream, write, f"{warehouse.root}/_state/{table}/checkpoint")
    return warehouse.read_partitions(table).drop(BATCH_COLUMN)


def patient_clean_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_view(spark, data_dir, PATIENT)


def encounter_clean_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_view(spark, data_dir, ENCOUNTER)


def condition_clean_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_view(spark, data_dir, CONDITION)


def observation_clean_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_view(spark, data_dir, OBSERVATION)


# --- silver -------------------------------------------------------------------

def stored_clean(spark: SparkSession, data_dir: str, resource: ResourceSpec | str,
                 warehouse: Warehouse, rescued: bool = True) -> DataFrame:
    """The type's clean view, written to ``clean_<type>`` so that its records are parsed once.

    It leaves ``_rescued_data`` out unless ``rescued`` is set.
    """
    spec = _spec(resource)
    return warehouse.overwrite(Layers(spark, data_dir, rescued=rescued).clean(spec), f"clean_{spec.lower}",
                               comment=f"Flat change feed of {spec.name} resources.",
                               properties={"layer": "silver"})


def build_silver(clean: DataFrame, resource: ResourceSpec | str, warehouse: Warehouse) -> DataFrame:
    """Write a type's full history to ``silver_<type>`` and count the rejects.

    ``clean`` is read several times, so it should be stored. The number of rejected rows (NULL
    ``updated_at``) replaces the type's row in ``silver_rejects``.
    """
    spec, spark = _spec(resource), clean.sparkSession
    history = silver_history(clean, spec, frequent=frequent_keys(clean, spec.key))
    table = warehouse.overwrite(history, spec.silver_table,
                                comment=f"Type-2 history of {spec.name} resources.",
                                properties={"layer": "silver"})
    rejected = clean.where(F.col("updated_at").isNull()).count()
    warehouse.replace_partitions(
        spark.createDataFrame([(rejected, spec.name)], "rejected bigint, resource_type string"),
        "silver_rejects", ["resource_type"], comment="Rows rejected for a NULL updated_at.",
        properties={"layer": "silver"})
    return table


def silver_job(spark: SparkSession, data_dir: str, resource: ResourceSpec | str) -> DataFrame:
    spec = _spec(resource)
    warehouse = Warehouse.fresh(spark, spec.silver_table)
    return build_silver(stored_clean(spark, data_dir, spec, warehouse), spec, warehouse)


def silver_patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full type-2 history of patients, written to ``silver_patient``."""
    return silver_job(spark, data_dir, PATIENT)


def silver_encounter_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full type-2 history of encounters, written to ``silver_encounter``."""
    return silver_job(spark, data_dir, ENCOUNTER)


def silver_condition_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full type-2 history of conditions, written to ``silver_condition``."""
    return silver_job(spark, data_dir, CONDITION)


def silver_observation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full type-2 history of observations, written to ``silver_observation``."""
    return silver_job(spark, data_dir, OBSERVATION)


def patient_history_content_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient history in which a new update time alone opens no version."""
    return Layers(spark, data_dir).history(PATIENT, content_only=True)


# --- gold ---------------------------------------------------------------------

def refresh_gold(spark: SparkSession, warehouse: Warehouse, as_of: _dt.date | str = DEFAULT_AS_OF,
                 tables: tuple[str, ...] = tuple(GOLD_COMMENTS)) -> dict[str, DataFrame]:
    """Rebuild the gold tables from the silver tables already in ``warehouse``.

    Call only after every silver table is complete: the overwrite of silver is
    not atomic across tables.
    """
    def current(spec: ResourceSpec) -> DataFrame:
        return current_versions(warehouse.read(spec.silver_table))

    built = {}
    for table in tables:
        if table == "gold_patient_current_snapshot":
            df = patient_snapshot(current(PATIENT), as_of)
        elif table == "gold_clinical_encounter_master":
            df = encounter_master(current(ENCOUNTER), current(PATIENT), current(CONDITION))
        elif table == "gold_observation_analytics":
            df = observation_analytics(current(OBSERVATION), current(PATIENT))
        else:
            raise ValueError(f"unknown gold table {table}")
        built[table] = warehouse.overwrite(df, table, comment=GOLD_COMMENTS[table],
                                           properties={"layer": "gold"})
    return built


def _gold_job(spark: SparkSession, data_dir: str, table: str, needs: tuple[ResourceSpec, ...],
              as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    warehouse = Warehouse.fresh(spark, table)
    for spec in needs:
        build_silver(stored_clean(spark, data_dir, spec, warehouse), spec, warehouse)
    return refresh_gold(spark, warehouse, as_of, (table,))[table]


def gold_patient_current_snapshot(spark: SparkSession, data_dir: str,
                                  as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Current patients with ``current_age`` at ``as_of``."""
    return _gold_job(spark, data_dir, "gold_patient_current_snapshot", (PATIENT,), as_of)


def gold_clinical_encounter_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current encounters with patient demographics and conditions."""
    return _gold_job(spark, data_dir, "gold_clinical_encounter_master",
                     (PATIENT, ENCOUNTER, CONDITION))


def gold_observation_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current observations with the patient's gender and birth date."""
    return _gold_job(spark, data_dir, "gold_observation_analytics", (PATIENT, OBSERVATION))


def gold_observation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single measurements inside current panel observations."""
    columns = ("patient_reference", "encounter_reference", "observation_name",
               "effective_timestamp", "status", "_record")
    current = latest_deliveries(Layers(spark, data_dir).clean(OBSERVATION), OBSERVATION.key, columns)
    return Warehouse.fresh(spark, "gold_observation_components").overwrite(
        observation_components(current), "gold_observation_components",
        comment="One row per measurement inside a current panel observation.",
        properties={"layer": "gold"})
