"""Jobs reporting on landed data quality across the four resource types."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import quality
from wardflow.operators.bronze import bronze_rows
from wardflow.plans.layers import Layers
from wardflow.resources import SPECS, ResourceSpec
from wardflow.sources.tables import Warehouse

# Report order of the resource types.
REPORT_TYPES = ("Patient", "Encounter", "Condition", "Observation")


# Reference SQL (DuckDB dialect) for the file-version report, used to test it.
FILE_VERSIONS_REPORT_SQL = """
WITH recs AS (
  SELECT 'Patient' AS resource_type, * FROM patient_records
  UNION ALL SELECT 'Encounter', * FROM encounter_records
  UNION ALL SELECT 'Condition', * FROM condition_records
  UNION ALL SELECT 'Observation', * FROM observation_records),
versions AS (
  SELECT resource_type, file_path, modified_at, count(DISTINCT position) AS records,
         CAST(regexp_extract(file_path, 'date=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS fetch_date
  FROM recs GROUP BY resource_type, file_path, modified_at)
SELECT resource_type, file_path, modified_at, fetch_date, CAST(records AS INTEGER) AS records,
       CAST(row_number() OVER (PARTITION BY file_path ORDER BY modified_at) AS INTEGER) AS version_no,
       lead(modified_at) OVER (PARTITION BY file_path ORDER BY modified_at) IS NULL AS is_latest,
       CAST(CAST(timezone('UTC', modified_at) AS DATE) - fetch_date AS INTEGER) AS days_after_fetch
FROM versions
"""


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def per_type(layers: Layers, build: Callable[[Layers, ResourceSpec], DataFrame]) -> DataFrame:
    return _union([build(layers, SPECS[t]) for t in REPORT_TYPES])


def _raw_bronze(layers: Layers, spec: ResourceSpec) -> DataFrame:
    """Bronze over every landed row, copies included."""
    return bronze_rows(layers.records(spec), spec, layers.base_url, layers.load_ts, dedup=False)


def rejected_records_quarantine(spark: SparkSession, data_dir: str,
                                warehouse: Warehouse | None = None) -> DataFrame:
    """Records that cannot enter history, written to ``quarantine`` with counts."""
    layers = Layers(spark, data_dir)
    rejects = per_type(layers, lambda ly, s: quality.rejected_records(ly.bronze(s), s.name))
    wh = warehouse or Warehouse.fresh(spark, "quarantine")
    table = wh.overwrite(rejects, "quarantine", comment="Landed records rejected before history.",
                         properties={"layer": "bronze"})
    wh.overwrite(table.groupBy("resource_type", "reason").count(), "quarantine_counts",
                 comment="Rejected records per type and reason.")
    return table


def rescued_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescued paths per type: rows, resources and first and last landing."""
    layers = Layers(spark, data_dir)
    return per_type(layers, lambda ly, s: quality.rescued_paths(ly.bronze(s), s.name))


def file_versions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file version, its size and whether a later version replaced it."""
    layers = Layers(spark, data_dir)
    return per_type(layers, lambda ly, s: quality.file_versions(ly.records(s), s.name))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats, versions, repeat deliveries and conflicts per type and fetch day."""
    layers = Layers(spark, data_dir)
    return per_type(layers, lambda ly, s: quality.delivery_counts(_raw_bronze(ly, s), s.name))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions that landed after newer versions of the same resource, by days late."""
    layers = Layers(spark, data_dir)
    return per_type(layers, lambda ly, s: quality.late_versions(ly.bronze(s), s.name))


def conflicting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions delivered with different contents, and the one history keeps."""
    layers = Layers(spark, data_dir)
    return per_type(layers, lambda ly, s: quality.conflicting(_raw_bronze(ly, s), s.name))


def stage_metrics(spark: SparkSession, data_dir: str,
                  warehouse: Warehouse | None = None) -> DataFrame:
    """Row counts per stage and type, appended to ``stage_metrics`` for this run."""
    layers = Layers(spark, data_dir)
    metrics = per_type(layers, lambda ly, s: quality.stage_counts(
        ly.records(s), ly.bronze(s, flag_rescued=True), s.name))
    wh = warehouse or Warehouse.fresh(spark, "stage_metrics")
    wh.append(metrics.withColumn("run_at", F.current_timestamp()), "stage_metrics",
              comment="Row counts per stage and resource type, one set per run.")
    return wh.read("stage_metrics").drop("run_at")


def infer_landing_schema(spark: SparkSession, data_dir: str,
                         warehouse: Warehouse | None = None) -> DataFrame:
    """Infer each type's schema from all its records, apply the hints and store it.

    Spark merges the record schemas in one distributed aggregate; only the merged
    schema text, whose size depends on the schema and not on the data, reaches
    the driver to be listed as paths.
    """
    layers = Layers(spark, data_dir)
    rows = []
    for name in REPORT_TYPES:
        found = quality.merged_schema(layers.records(SPECS[name])).first()
        paths = quality.schema_paths(found["schema"]) if found and found["schema"] else []
        rows.extend((name, path, kind) for path, kind in quality.apply_hints(paths))
    inferred = spark.createDataFrame(rows, "resource_type string, path string, data_type string")
    wh = warehouse or Warehouse.fresh(spark, "landing_schema")
    return wh.overwrite(inferred, "landing_schema",
                        comment="Inferred landing schema per resource type, with type hints.")
