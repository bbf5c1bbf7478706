import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardflow.functions import (age_years, length_of_stay_days, parse_date, parse_instant,
                                reference_id)


@pytest.mark.parametrize("reference, expected", [
    ("Patient/1", "1"), ("Patient/1/_history/2", "1"), ("Group/1", "1"),
    ("http://host/Patient/1", ""), ("Patient/", ""),
    ("urn:uuid:1", None), ("#contained", None), (None, None),
])
def test_reference_id(spark, reference, expected):
    df = spark.createDataFrame([(reference,)], "r string")
    assert df.select(reference_id("r")).first()[0] == expected


@pytest.mark.parametrize("text, expected", [
    ("2024-03-05T20:00:00-05:00", dt.datetime(2024, 3, 6, 1, 0)),
    ("2026-09-02T01:38:52+02:00", dt.datetime(2026, 9, 1, 23, 38, 52)),
    ("2026-09-01T22:46:26.550+00:00", dt.datetime(2026, 9, 1, 22, 46, 26, 550000)),
    ("2024-03-01T08:00:00Z", dt.datetime(2024, 3, 1, 8, 0)),
    ("2024-03-07", dt.datetime(2024, 3, 7)),
    ("1974", dt.datetime(1974, 1, 1)), ("1974-12", dt.datetime(1974, 12, 1)),
    ("yesterday", None), (" 2024-03-07", None), (None, None),
])
def test_parse_instant(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_instant("t")).first()[0] == expected


@pytest.mark.parametrize("text, expected", [
    ("2000-03-10", dt.date(2000, 3, 10)), ("1974", dt.date(1974, 1, 1)),
    ("1974-12", dt.date(1974, 12, 1)), ("March 1974", None),
])
def test_parse_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_date("t")).first()[0] == expected


def test_length_of_stay_counts_calendar_days(spark):
    rows = [(dt.datetime(2024, 3, 1, 23, 50), dt.datetime(2024, 3, 2, 0, 10), 1),
            (dt.datetime(2024, 3, 1, 8), dt.datetime(2024, 3, 1, 20), 0),
            (dt.datetime(2024, 3, 7), dt.datetime(2024, 3, 5), -2),
            (dt.datetime(2024, 3, 7), None, None)]
    df = spark.createDataFrame(rows, "a timestamp, d timestamp, want int")
    got = df.select(length_of_stay_days("a", "d").alias("los"), "want").collect()
    assert all(r.los == r.want for r in got)


def test_age_is_fractional_years(spark):
    df = spark.createDataFrame([(dt.date(1974, 1, 1),)], "b date")
    age = df.select(age_years("b", dt.date(2024, 3, 10))).first()[0]
    assert age == pytest.approx(18331 / 365.25)
    assert df.select(age_years(F.col("b"), "1973-12-31")).first()[0] < 0
