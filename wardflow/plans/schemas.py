"""Carry each resource type's landing schema from run to run, and log what every run changed.

A run covers what landed on one day. Its records are merged into one schema, and that into the
schema stored after the run before, so records are read once, by the run that loads them.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import quality
from wardflow.plans.quality import REPORT_TYPES
from wardflow.resources import SPECS
from wardflow.sources.records import read_records
from wardflow.sources.tables import Warehouse

SCHEMA_TABLE = "landing_schema_runs"
CHANGE_TABLE = "schema_changes"
SCHEMA_DDL = "resource_type string, run_date date, schema string"
CHANGE_DDL = "resource_type string, run_date date, path string, old_type string, new_type string"


def run_schemas(records: DataFrame, after: _dt.date | None = None) -> list[tuple[_dt.date, str | None]]:
    """The merged schema of each day's records, for days later than ``after``.

    Records merge on the executors; a short text per day comes back.
    """
    day = F.to_date("modified_at")
    parsed = F.try_parse_json("record")
    is_object = F.try_variant_get(parsed, "$", "map<string,variant>").isNotNull()
    new = records if after is None else records.where(day > F.lit(after))
    daily = new.select(day.alias("run_date"), F.when(is_object, parsed).alias("value")).groupBy("run_date").agg(
        F.schema_of_variant_agg("value").alias("schema"), F.count("value").alias("objects"))
    return [(r.run_date, r.schema if r.objects else None) for r in daily.orderBy("run_date").collect()]


def log_schema_runs(records: DataFrame, resource_type: str, warehouse: Warehouse) -> None:
    """Store the schema after every new run of a type, and the paths that each run changed."""
    spark = records.sparkSession
    schema, last, paths = None, None, {}
    if warehouse.exists(SCHEMA_TABLE):
        stored = (warehouse.read(SCHEMA_TABLE).where(F.col("resource_type") == resource_type)
                  .orderBy(F.desc("run_date")).first())
        if stored:
            schema, last = json.loads(stored.schema), stored.run_date
            paths = dict(quality.apply_hints(quality.node_paths(schema)))
    schemas, changes = [], []
    for run_date, text in run_schemas(records, last):
        if text:
            schema = quality.merge_nodes(schema, quality.schema_node(text))
        now = dict(quality.apply_hints(quality.node_paths(schema)))
        changes += [(resource_type, run_date, path, paths.get(path), now.get(path))
                    for path in sorted(paths.keys() | now.keys()) if paths.get(path) != now.get(path)]
        schemas.append((resource_type, run_date, json.dumps(schema)))
        paths = now
    # The schema is stored last: a run stopped before is logged again, and its rows replace nothing.
    for rows, table, ddl, comment in (
            (changes, CHANGE_TABLE, CHANGE_DDL, "Paths of the landing schema that each run added, retyped or removed."),
            (schemas, SCHEMA_TABLE, SCHEMA_DDL, "Each resource type's landing schema after every run.")):
        warehouse.append(spark.createDataFrame(rows, ddl), table, comment=comment, properties={"layer": "raw"})


def schema_change_log(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Which fields every run added, retyped or removed; runs already logged are not read again."""
    warehouse = warehouse or Warehouse.fresh(spark, "schema_changes")
    for name in REPORT_TYPES:
        log_schema_runs(read_records(spark, data_dir, SPECS[name]), name, warehouse)
    return warehouse.read(CHANGE_TABLE).distinct()
