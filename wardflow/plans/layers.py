"""Lazily composed stages over one folder of landed data.

``Layers`` wires records -> bronze -> clean view -> history for each resource
type. Nothing runs until a result is written or collected, so Catalyst sees each
query's whole plan and prunes the columns it does not need.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators.bronze import bronze_rows
from wardflow.operators.flatten import flatten
from wardflow.operators.history import current_versions, silver_history
from wardflow.resources import DEFAULT_BASE_URL, ResourceSpec, spec_for
from wardflow.session import new_run_dir, prepare
from wardflow.sources.records import read_records

DEFAULT_AS_OF = _dt.date(2027, 1, 1)


def _spec(resource: ResourceSpec | str) -> ResourceSpec:
    return resource if isinstance(resource, ResourceSpec) else spec_for(resource)


class Layers:
    """Bronze, clean and silver frames for the records stored under ``data_dir``.

    Without ``rescued``, clean views and histories leave ``_rescued_data`` out. Finding what a schema
    does not know takes at least as long as reading the flat columns does.
    """

    def __init__(self, spark: SparkSession, data_dir: str, base_url: str = DEFAULT_BASE_URL,
                 load_ts: _dt.datetime | str | None = None, materialize: bool = True,
                 rescued: bool = True):
        self.spark = prepare(spark)
        self.data_dir = data_dir
        self.base_url = base_url
        self.load_ts = load_ts
        self.materialize = materialize
        self.rescued = rescued
        self._histories: dict[tuple[str, bool], DataFrame] = {}
        self._scratch: str | None = None

    def records(self, resource: ResourceSpec | str) -> DataFrame:
        return read_records(self.spark, self.data_dir, _spec(resource))

    def bronze(self, resource: ResourceSpec | str, flag_rescued: bool = False) -> DataFrame:
        spec = _spec(resource)
        return bronze_rows(self.records(spec), spec, self.base_url, self.load_ts, flag_rescued=flag_rescued)

    def clean(self, resource: ResourceSpec | str) -> DataFrame:
        spec = _spec(resource)
        if self.rescued:
            return flatten(self.bronze(spec), spec)
        bronze = bronze_rows(self.records(spec), spec, self.base_url, self.load_ts, keep_parsed=True)
        return flatten(bronze, spec).drop("_rescued_data")

    def history(self, resource: ResourceSpec | str, content_only: bool = False) -> DataFrame:
        """The type's history, built once per ``Layers``.

        With ``materialize`` the history is written once as Parquet under the
        session's checkpoint folder the first time it is asked for and read back,
        so a job that uses it several times parses the landed records once and
        plans a short lineage.
        """
        spec = _spec(resource)
        key = (spec.name, content_only)
        if key not in self._histories:
            history = silver_history(self.clean(spec), spec, content_only=content_only)
            if self.materialize:
                if self._scratch is None:
                    self._scratch = new_run_dir(self.spark, "layers")
                path = f"{self._scratch}/{spec.silver_table}{'_content' if content_only else ''}"
                history.write.mode("overwrite").parquet(path)
                history = self.spark.read.parquet(path)
            self._histories[key] = history
        return self._histories[key]

    def current(self, resource: ResourceSpec | str) -> DataFrame:
        return current_versions(self.history(resource))
