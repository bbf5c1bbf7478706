"""Landed records: one row per element of a landed page file.

A page file lives at ``<volume>/<Type>/date=<yyyy-MM-dd>/page_<n>.json`` and a
file version is ``(file_path, modified_at)``. Rows equal in
``(file_path, position, modified_at)`` are copies of one element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.resources import ResourceSpec
from wardflow.session import read_table

RECORD_COLUMNS = ("file_path", "position", "modified_at", "record")
RECORD_SCHEMA_DDL = "file_path STRING, position INT, modified_at TIMESTAMP, record STRING"
ELEMENT_KEY = ("file_path", "position", "modified_at")


def read_records(spark: SparkSession, data_dir: str, spec: ResourceSpec) -> DataFrame:
    """The landed records of one resource type, as stored."""
    return read_table(spark, data_dir, spec.records_table).select(*RECORD_COLUMNS)


def one_row_per_element(records: DataFrame) -> DataFrame:
    """Collapse copies: each file version's element is read once.

    The shuffle is requested with the session's shuffle partition count, which the
    de-duplication reuses; an explicit count keeps adaptive execution from
    coalescing it into a few partitions, because the records that follow are
    parsed and conformed, which costs far more CPU than their shuffle size says.
    """
    partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (records.repartition(partitions, *ELEMENT_KEY)
            .dropDuplicates(list(ELEMENT_KEY)))


def fetch_date_of(path: Column | str) -> Column:
    """The ``date=`` value in a landing path, as a date (NULL when absent)."""
    path = F.col(path) if isinstance(path, str) else path
    text = F.regexp_extract(path, r"date=(\d{4}-\d{2}-\d{2})", 1)
    return F.when(text != "", text).try_cast("date")
