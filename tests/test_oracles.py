"""Queries with reference SQL agree with it when DuckDB runs the SQL on the same tables."""

import datetime as dt

import duckdb
import pytest

from wardflow.plans import quality

TABLES = ("api_pages", "patient_records", "encounter_records", "condition_records",
          "observation_records")


def duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'")
    return con.execute(sql).fetchall()


def normal(value):
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else \
            value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def rows(values):
    return sorted((tuple(normal(v) for v in row) for row in values), key=str)


@pytest.mark.parametrize("query, sql", [
    (quality.file_versions_report, quality.FILE_VERSIONS_REPORT_SQL),
])
def test_query_matches_reference_sql(spark, data_root, query, sql):
    data_dir = f"{data_root}/sf0.001"
    assert rows(query(spark, data_dir).collect()) == rows(duck(data_dir, sql))
