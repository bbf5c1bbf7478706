"""Tables and releases that readers never see half-done, on small rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import record_rows, records_frame
from wardflow.plans.publishing import changed_rows, gold_release_delta
from wardflow.resources import SPECS
from wardflow.sources.tables import Warehouse


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "n int")


def failing(spark):
    """Rows whose second half fails while they are written."""
    return spark.range(0, 20, 1, 4).select(F.when(F.col("id") < 10, F.col("id")).otherwise(
        F.raise_error(F.lit("stopped"))).cast("int").alias("n"))


def content(df):
    return sorted(r.n for r in df.collect())


def test_a_stopped_overwrite_leaves_the_table_as_it_was(spark, monkeypatch):
    warehouse = Warehouse.fresh(spark, "overwrite")
    warehouse.overwrite(numbers(spark, 1, 2), "t", comment="two", properties={"layer": "gold"})
    reader = spark.table(warehouse.name("t"))
    with pytest.raises(Exception, match="stopped"):
        warehouse.overwrite(failing(spark), "t")
    assert content(warehouse.read("t")) == [1, 2]
    with monkeypatch.context() as stop:
        stop.setattr(warehouse, "_switch", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            warehouse.overwrite(numbers(spark, 7), "t")
    assert content(warehouse.read("t")) == [1, 2]
    assert content(warehouse.overwrite(numbers(spark, 7), "t")) == [7]
    assert content(reader) == [1, 2]  # who began before the switch still reads whole rows
    assert warehouse.properties("t")["layer"] == "gold"
    assert warehouse.overwrite(numbers(spark, 7).withColumn("m", F.lit("x")), "t").columns == ["n", "m"]


def test_changed_rows_name_the_columns_that_differ(spark):
    ddl = "id string, a int, b string"
    before = spark.createDataFrame([("same", 1, None), ("one", 1, "x"), ("null", None, "x"), ("", 1, "x")], ddl)
    after = spark.createDataFrame([("same", 1, None), ("one", 2, "x"), ("null", 3, None), ("", 1, "x"),
                                   ("new", None, None)], ddl)
    found = {r.id: (r.change, r.changed_columns, r.a) for r in changed_rows(before, after, "id").collect()}
    assert found == {"one": ("changed", ["a"], 2), "null": ("changed", ["a", "b"], 3), "new": ("added", [], None)}


def test_the_delta_of_releases_stores_no_rescued_data(spark, tmp_path, monkeypatch):
    for spec in SPECS.values():
        records_frame(spark, record_rows(spec.name, [
            {"id": "a", "meta": {"lastUpdated": "2024-03-01T00:00:00Z"}, "note": "x"}])).write.parquet(
                f"{tmp_path}/{spec.records_table}.parquet")
    stored, overwrite = {}, Warehouse.overwrite
    monkeypatch.setattr(Warehouse, "overwrite", lambda self, df, table, *args, **kwargs: stored.setdefault(
        table, overwrite(self, df, table, *args, **kwargs)))
    [row] = gold_release_delta(spark, str(tmp_path), dt.datetime(2024, 1, 1)).collect()
    assert (row.observation_id, row.change) == ("a", "added")
    assert len(stored) == 4 and not any("_rescued_data" in table.columns for table in stored.values())
