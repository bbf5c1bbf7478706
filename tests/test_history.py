import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import record_rows, records_frame
from tests.golden import PATIENTS
from wardflow.operators.bronze import bronze_rows
from wardflow.operators.flatten import flatten
from wardflow.operators.history import (END, SPAN, START, current_versions, frequent_keys,
                                        rejected_changes, scd2_history, silver_history, time_spans,
                                        with_version_at)
from wardflow.resources import PATIENT


def ts(day, hour=0):
    return dt.datetime(2024, 3, day, hour)


def patient_clean(spark):
    df = records_frame(spark, record_rows("Patient", PATIENTS))
    return flatten(bronze_rows(df, PATIENT, load_ts="2024-03-10 00:00:00"), PATIENT)


def test_clean_view_columns_and_first_elements(spark):
    clean = patient_clean(spark)
    assert clean.columns[:18] == PATIENT.flat_columns + ["extraction_timestamp", "api_url_or_params",
                                                        "_rescued_data"]
    first = clean.where((F.col("patient_id") == "p1") & (F.col("city") == "Leeds")).first()
    assert (first.last_name, first.first_name, first.primary_language) == ("Sample", "Ada", "English")
    p2 = clean.where(F.col("patient_id") == "p2").first()
    assert p2.last_name is None and p2.birth_date == dt.date(1974, 1, 1)
    assert clean.where(F.col("patient_id").isNull()).count() == 0
    assert clean.count() == 6


def test_golden_patient_history(spark):
    clean = patient_clean(spark)
    history = silver_history(clean, PATIENT)
    got = sorted((r.patient_id, r.city, r[START], r[END]) for r in history.collect())
    assert got == [("p1", "Hull", ts(2, 8), ts(3, 8)), ("p1", "Leeds", ts(1, 8), ts(2, 8)),
                   ("p1", "York", ts(3, 8), None), ("p2", None, ts(1, 9), None)]
    assert rejected_changes(clean).count() == 1
    assert current_versions(history).count() == 2


def changes(spark, rows):
    """Rows of (key, value, seq day or None, modified day, record text)."""
    return spark.createDataFrame(
        [(k, v, None if s is None else ts(s), ts(m), rec) for k, v, s, m, rec in rows],
        "k string, v string, updated_at timestamp, _modified_at timestamp, _record string")


def intervals(df):
    return sorted(((r.v, r[START].day, r[END].day if r[END] else None) for r in df.collect()), key=str)


@pytest.mark.parametrize("rows, tracked_all, content_only", [
    ([("a", "A", 1, 1, "x"), ("a", "A", 1, 2, "x")], [("A", 1, None)], [("A", 1, None)]),
    ([("a", "A", 1, 1, "x"), ("a", "A", 3, 1, "y")], [("A", 1, 3), ("A", 3, None)], [("A", 1, None)]),
    ([("a", "A", 1, 1, "x"), ("a", "A", 3, 1, "y"), ("a", "B", 2, 5, "z")],
     [("A", 1, 2), ("A", 3, None), ("B", 2, 3)], [("A", 1, 2), ("A", 3, None), ("B", 2, 3)]),
    ([("a", "B", 2, 1, "x"), ("a", "A", 1, 3, "y")], [("A", 1, 2), ("B", 2, None)],
     [("A", 1, 2), ("B", 2, None)]),
    ([("a", "A", 1, 1, "x"), ("a", None, 2, 1, "y")], [("A", 1, 2), (None, 2, None)],
     [("A", 1, 2), (None, 2, None)]),
    ([("a", "A", 1, 1, "x"), ("a", "B", 1, 1, "y")], [("B", 1, None)], [("B", 1, None)]),
    ([("a", "A", 1, 2, "x"), ("a", "B", 1, 1, "y")], [("A", 1, None)], [("A", 1, None)]),
])
def test_scd2_edge_cases(spark, rows, tracked_all, content_only):
    df = changes(spark, rows)
    assert intervals(scd2_history(df, "k")) == sorted(tracked_all, key=str)
    assert intervals(scd2_history(df, "k", tracked=["v"])) == sorted(content_only, key=str)


def test_null_sequence_is_rejected(spark):
    df = changes(spark, [("a", "A", None, 1, "x"), ("a", "B", 2, 1, "y")])
    assert intervals(scd2_history(df, "k")) == [("B", 2, None)]
    assert rejected_changes(df).count() == 1


def test_content_only_takes_lineage_from_last_row_of_run(spark):
    df = changes(spark, [("a", "A", 1, 1, "x"), ("a", "A", 2, 1, "y"), ("a", "B", 4, 1, "z")])
    rows = sorted(scd2_history(df, "k", tracked=["v"]).collect(), key=lambda r: r[START])
    assert [(r.updated_at.day, r[START].day) for r in rows] == [(2, 1), (4, 4)]


def test_history_ignores_arrival_order(spark):
    rows = [("a", "A", 1, 1, "x"), ("a", "B", 3, 2, "y"), ("a", "C", 2, 4, "z"), ("b", "Q", 5, 1, "q")]
    forward = intervals(scd2_history(changes(spark, rows), "k"))
    backward = intervals(scd2_history(changes(spark, list(reversed(rows))), "k"))
    assert forward == backward == sorted([("A", 1, 2), ("B", 3, None), ("C", 2, 3), ("Q", 5, None)],
                                         key=str)


def test_version_at_an_instant_equals_the_interval_join(spark):
    history = spark.sql("""SELECT * FROM VALUES ('a', 1, 3, 'x'), ('a', 3, 7, NULL), ('a', 7, NULL, 'z'),
                        ('', 2, NULL, 'e') AS t(id, s, e, city)""").selectExpr(
        "id", "timestamp_seconds(s) AS __START_AT", "timestamp_seconds(e) AS __END_AT", "city")
    rows = spark.sql("""SELECT id AS who, timestamp_seconds(t) AS at FROM
                     (SELECT explode(array('a', '', 'unknown', NULL)) AS id)
                     CROSS JOIN (SELECT explode(array(0, 1, 2, 3, 6, 7, 9, 9, NULL)) AS t)""")
    found = with_version_at(rows, "who", "at", history, "id", ["city"])
    valid = ((rows["who"] == history["id"]) & (history["__START_AT"] <= rows["at"])
             & (history["__END_AT"].isNull() | (rows["at"] < history["__END_AT"])))
    expected = rows.join(history, valid, "left").select("who", "at", "city")
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_frequent_keys_are_spread_over_tasks_without_other_results(spark):
    rng = random.Random(11)
    # Made-up changes: one key has most of them, with repeated instants and long stays of one value.
    rows = [(rng.choice("aaaaaaab") if i % 9 else None, rng.choice(["A", "A", "A", "B", None]),
             rng.choice([None, *range(1, 29)]), rng.randint(1, 9), f"r{i}") for i in range(400)]
    df = changes(spark, rows)
    assert frequent_keys(df, "k", tasks=4, least=10) == ["a"]
    assert frequent_keys(df, "k", tasks=4) == []
    spans = time_spans(df, "k", ["a"], tasks=4).groupBy(SPAN).count().collect()
    assert len(spans) == 4 and max(r["count"] for r in spans) < 120
    for tracked in (None, ["v"]):
        whole = scd2_history(df, "k", tracked=tracked)
        spread = scd2_history(df, "k", tracked=tracked, frequent=["a"], tasks=4)
        assert spread.columns == whole.columns
        assert sorted(map(str, spread.collect())) == sorted(map(str, whole.collect()))
