"""Load landed records run by run and log what every stage of a run read, wrote and left out.

A run takes what landed in one month and is loaded on top of the runs before. Each stage reads
what the stage before stored and writes a folder of its own for the run, so a run that is
repeated replaces its rows. Resource types are loaded side by side.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators.bronze import bronze_rows
from wardflow.operators.flatten import flatten
from wardflow.plans.quality import REPORT_TYPES
from wardflow.resources import SPECS, ResourceSpec
from wardflow.sources.records import read_records
from wardflow.sources.tables import Warehouse

RUN_COLUMN = "_run"
EVENT_TABLE = "pipeline_events"
EVENT_DDL = ("run_month date, resource_type string, stage string, rows_in bigint, rows_out bigint, "
             "duplicates bigint, rejected bigint, rescued bigint, duration_seconds double")


@dataclass
class MonthlyLoader:
    """Loads one resource type's records into tables under ``root``, a month at a time."""

    records: DataFrame
    spec: ResourceSpec
    root: str

    def _write(self, rows: DataFrame, stage: str, run: str) -> DataFrame:
        folder = f"{self.root}/{stage}_{self.spec.lower}/{RUN_COLUMN}={run}"
        rows.write.mode("overwrite").parquet(folder)
        return rows.sparkSession.read.parquet(folder)

    def run(self, month: _dt.date, earlier: list[str]) -> Iterator[tuple]:
        """Load one month; yields a row of ``EVENT_DDL`` per stage. ``earlier`` names the runs before."""
        run, key = f"{month:%Y-%m}", self.spec.key
        began = time.monotonic()

        def event(stage: str, rows_in: int, rows_out: int, duplicates: int = 0, rejected: int = 0,
                  rescued: int = 0) -> tuple:
            nonlocal began
            took, began = time.monotonic() - began, time.monotonic()
            return (month, self.spec.name, stage, rows_in, rows_out, duplicates, rejected, rescued, took)

        landed = self.records.where(F.trunc(F.to_date("modified_at"), "month") == F.lit(month))
        read = landed.count()
        bronze = self._write(bronze_rows(landed, self.spec), "bronze", run)
        loaded, rescued = bronze.agg(F.count(F.lit(1)), F.count("_rescued_data")).first()
        yield event("bronze", read, loaded, duplicates=read - loaded, rescued=rescued)

        clean = self._write(flatten(bronze, self.spec), "clean", run)
        kept, usable = clean.agg(F.count(F.lit(1)), F.count("updated_at")).first()
        yield event("clean", loaded, kept, rejected=loaded - kept)

        versions = clean.where(F.col("updated_at").isNotNull()).select(key, "updated_at").distinct()
        if earlier:
            folder = f"{self.root}/versions_{self.spec.lower}"
            known = clean.sparkSession.read.parquet(*[f"{folder}/{RUN_COLUMN}={e}" for e in earlier])
            versions = versions.join(known, [key, "updated_at"], "left_anti")
        new = self._write(versions, "versions", run).count()
        yield event("history", kept, new, duplicates=usable - new, rejected=kept - usable)


def load_by_month(spark: SparkSession, data_dir: str, spec: ResourceSpec, root: str) -> list[tuple]:
    """Run every month in which records of a type landed, in order."""
    records = read_records(spark, data_dir, spec)
    months = [r[0] for r in records.select(F.trunc(F.to_date("modified_at"), "month")).distinct().collect()]
    loader, events, done = MonthlyLoader(records, spec, root), [], []
    for month in sorted(months):
        events += loader.run(month, done)
        done.append(f"{month:%Y-%m}")
    return events


def pipeline_event_log(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rows read, written, repeated and rejected by each stage of every monthly load, and its time."""
    warehouse = warehouse or Warehouse.fresh(spark, "pipeline_events")

    def load(name: str) -> list[tuple]:
        return load_by_month(spark, data_dir, SPECS[name], warehouse.root)

    with ThreadPoolExecutor(len(REPORT_TYPES)) as pool:
        loads = list(pool.map(inheritable_thread_target(spark)(load), REPORT_TYPES))
    for events in loads:
        warehouse.append(spark.createDataFrame(events, EVENT_DDL), EVENT_TABLE,
                         comment="One row per run, resource type and stage.", properties={"layer": "raw"})
    return warehouse.read(EVENT_TABLE)
