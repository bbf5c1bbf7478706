"""Report operators on small invented inputs, including odd rows."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tests.conftest import record_rows, records_frame
from wardflow.operators.bronze import bronze_rows
from wardflow.operators.quality import late_versions, rescued_paths, schema_paths
from wardflow.plans.clinical import reference_form
from wardflow.resources import PATIENT


def test_reference_forms(spark):
    cases = {"Patient/7": "relative", "Patient/7/_history/3": "versioned", "Patient/": "empty_id",
             "Group/7": "other_type", "https://host/Patient/7": "absolute", "urn:uuid:1": "urn",
             "#c1": "contained", "Patient/7/x": "other", "7": "other",
             "Patient/7/_history/x": "other", "http://h/x": "absolute"}
    df = spark.createDataFrame([(k,) for k in cases], "r string")
    got = {r.r: r.form for r in df.select("r", reference_form(F.col("r"), "Patient").alias("form")).collect()}
    assert got == cases


def test_late_versions_measure_days_from_earliest_newer_arrival(spark):
    def version(updated, landed_day, page):
        return record_rows("Patient", [{"id": "a", "meta": {"lastUpdated": updated}}],
                           modified_at=dt.datetime(2024, 3, landed_day, 6), page=page)
    rows = (version("2024-03-01T00:00:00Z", 10, 1)      # oldest version, lands last
            + version("2024-03-02T00:00:00Z", 3, 2)     # newest, lands first
            + version("2024-03-01T12:00:00Z", 5, 3)     # middle, lands after the newest
            + version("2024-03-02T00:00:00Z", 2, 4))    # the newest again, even earlier
    got = sorted(tuple(r) for r in late_versions(bronze_rows(records_frame(spark, rows), PATIENT),
                                                 "Patient").collect())
    assert got == [("Patient", 3, 1, 1), ("Patient", 8, 1, 1)]


def test_rescued_paths_replace_indexes(spark):
    resources = [{"id": "a", "name": [{"use": "x"}, {"use": "y"}]}, {"id": "a", "extra": 1},
                 {"name": [{"use": "z"}]}, "not json"]
    df = records_frame(spark, record_rows("Patient", resources))
    got = {r.path: (r.rows, r.resources) for r in rescued_paths(bronze_rows(df, PATIENT), "Patient").collect()}
    assert got == {"name[].use": (2, 1), "extra": (1, 1), "$": (1, 0)}


def test_schema_paths_list_widest_kinds():
    text = "OBJECT<a: DECIMAL(21,1), b: ARRAY<BIGINT>, c: OBJECT<```x`: BOOLEAN, `d e`: VOID>, " \
           "f: VARIANT, g: ARRAY<OBJECT<h: STRING, i: ARRAY<VOID>>>>"
    assert schema_paths(text) == [
        ("a", "double"), ("b", "array<bigint>"), ("c", "struct"), ("c.`x", "boolean"),
        ("c.d e", "string"), ("f", "string"), ("g", "array<struct>"), ("g[].h", "string"),
        ("g[].i", "array<string>")]
