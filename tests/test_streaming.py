"""Streams fed in several micro-batches, with restarts, must match the batch results."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.conftest import record_rows, records_frame
from wardflow.operators.bronze import bronze_rows
from wardflow.operators.flatten import flatten
from wardflow.operators.history import current_versions, silver_history
from wardflow.plans.core import bronze_ingest
from wardflow.resources import ENCOUNTER, OBSERVATION
from wardflow.session import new_run_dir
from wardflow.sources.records import RECORD_SCHEMA_DDL
from wardflow.sources.tables import Warehouse
from wardflow.streaming import jobs
from wardflow.streaming.jobs import dedup_stream, history_stream
from wardflow.streaming.upkeep import (HistoryUpkeep, hourly_partials, merge_hourly, merge_open,
                                       open_partials)


def observation(oid, updated, value, status="final", hour=8):
    return {"id": oid, "meta": {"lastUpdated": updated}, "status": status,
            "code": {"coding": [{"display": "Heart rate"}]},
            "effectiveDateTime": f"2024-03-01T{hour:02d}:15:00Z", "valueQuantity": {"value": value}}


# Invented landing files, in landing order; the third lands late with an older
# version, the fourth repeats the first file exactly.
FILES = [
    (dt.datetime(2024, 3, 2, 5), [observation("o1", "2024-03-01T09:00:00Z", 70),
                                  observation("o2", "2024-03-01T09:00:00Z", 80)]),
    (dt.datetime(2024, 3, 3, 5), [observation("o1", "2024-03-02T09:00:00Z", 75, "amended", hour=9)]),
    (dt.datetime(2024, 3, 4, 5), [observation("o1", "2024-03-01T12:00:00Z", 72, "amended")]),
    (dt.datetime(2024, 3, 2, 5), [observation("o1", "2024-03-01T09:00:00Z", 70),
                                  observation("o2", "2024-03-01T09:00:00Z", 80)]),
]


def feed_rows(index):
    modified, resources = FILES[index]
    page = 1 if index in (0, 3) else index + 1
    return record_rows("Observation", resources, modified_at=modified, page=page)


def write_feed(spark, folder, indexes):
    for i in indexes:
        (spark.createDataFrame(feed_rows(i), RECORD_SCHEMA_DDL).coalesce(1)
         .write.mode("append").parquet(f"{folder}/part{i}"))


def batch_history(spark):
    rows = [r for i in range(len(FILES)) for r in feed_rows(i)]
    df = spark.createDataFrame(rows, RECORD_SCHEMA_DDL)
    return silver_history(flatten(bronze_rows(df, OBSERVATION), OBSERVATION), OBSERVATION)


def comparable(df):
    return sorted((r.observation_id, r.updated_at, r.value_numeric, r.status, r["__START_AT"], r["__END_AT"])
                  for r in df.collect())


@pytest.fixture()
def feed(spark):
    return new_run_dir(spark, "feed")


def test_stream_upkeep_matches_batch_across_restarts(spark, feed):
    root = new_run_dir(spark, "upkeep")
    derived = (("hourly", hourly_partials),)
    write_feed(spark, feed, [0, 1])
    history_stream(spark, feed, OBSERVATION, root, "*.parquet", 1, derived)
    write_feed(spark, feed, [2, 3])
    upkeep = history_stream(spark, feed, OBSERVATION, root, "*.parquet", 1, derived)
    expected = batch_history(spark)
    assert comparable(upkeep.history()) == comparable(expected)
    assert len(comparable(expected)) == 4
    rollup = sorted(merge_hourly(upkeep.derived_rows("hourly")).collect())
    want = merge_hourly(hourly_partials(current_versions(expected).withColumn("_bucket", F.lit(0))))
    assert rollup == sorted(want.collect())
    # The amended value moved o1 from the 08:00 window to the 09:00 window.
    assert {(r.window_start.hour, r.observations) for r in rollup} == {(8, 1), (9, 1)}


def test_replayed_batch_changes_nothing(spark, feed):
    root = new_run_dir(spark, "replay")
    write_feed(spark, feed, [0, 1, 2, 3])
    upkeep = history_stream(spark, feed, OBSERVATION, root, "*.parquet", 2)
    before = comparable(upkeep.history())
    batch = spark.createDataFrame(feed_rows(2), RECORD_SCHEMA_DDL)
    upkeep(batch, 1)
    assert comparable(upkeep.history()) == before


def files_below(folder):
    return {p: p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def test_a_batch_writes_only_the_keys_it_touches(spark, feed):
    root = new_run_dir(spark, "one_key")
    write_feed(spark, feed, [0])
    history_stream(spark, feed, OBSERVATION, root, "*.parquet")
    before = files_below(f"{root}/history")
    write_feed(spark, feed, [1])  # amends o1 only
    upkeep = history_stream(spark, feed, OBSERVATION, root, "*.parquet")
    after = files_below(f"{root}/history")
    assert before.items() <= after.items()
    written = spark.read.parquet(*[str(p) for p in after.keys() - before.keys()])
    assert {r.observation_id for r in written.collect()} == {"o1"}
    assert len(comparable(upkeep.history())) == 3


def test_merged_batches_give_the_same_history(spark, feed):
    upkeep = HistoryUpkeep(spark, OBSERVATION, new_run_dir(spark, "merged"), merged_batches=2,
                           derived=(("hourly", hourly_partials),))
    for i in range(4):
        upkeep(spark.createDataFrame(feed_rows(i), RECORD_SCHEMA_DDL), i)
    assert len(upkeep.merged.numbers()) == 1
    assert comparable(upkeep.history()) == comparable(batch_history(spark))
    upkeep(spark.createDataFrame(feed_rows(2), RECORD_SCHEMA_DDL), 2)  # replayed after the merge
    assert comparable(upkeep.history()) == comparable(batch_history(spark))
    assert sum(r.observations for r in merge_hourly(upkeep.derived_rows("hourly")).collect()) == 2


def test_first_arrival_dedup_emits_each_version_once(spark, feed):
    root = new_run_dir(spark, "dedup")
    write_feed(spark, feed, [0, 1])
    dedup_stream(spark, feed, OBSERVATION, root, "*.parquet", 1)
    write_feed(spark, feed, [2, 3])
    out = dedup_stream(spark, feed, OBSERVATION, root, "*.parquet", 1).output().collect()
    keys = [(r.observation_id, r.updated_at) for r in out]
    assert len(keys) == len(set(keys)) == 4
    assert all(r.first_landed.day in (2, 3, 4) for r in out)


def test_open_encounters_follow_the_current_version(spark, feed):
    def enc(eid, updated, status):
        return {"id": eid, "meta": {"lastUpdated": updated}, "status": status,
                "class": {"display": "inpatient encounter"}}
    rows = (record_rows("Encounter", [enc("e1", "2024-03-01T00:00:00Z", "in-progress"),
                                      enc("e2", "2024-03-01T00:00:00Z", "in-progress")],
                        modified_at=dt.datetime(2024, 3, 2))
            + record_rows("Encounter", [enc("e1", "2024-03-03T00:00:00Z", "finished")],
                          modified_at=dt.datetime(2024, 3, 4), page=2)
            + record_rows("Encounter", [enc("e1", "2024-03-02T00:00:00Z", "in-progress")],
                          modified_at=dt.datetime(2024, 3, 5), page=3))
    for i, chunk in enumerate((rows[:2], rows[2:3], rows[3:])):
        spark.createDataFrame(chunk, RECORD_SCHEMA_DDL).coalesce(1).write.parquet(f"{feed}/p{i}")
    upkeep = history_stream(spark, feed, ENCOUNTER, new_run_dir(spark, "open"), "*.parquet", 1,
                            (("open", open_partials),))
    assert merge_open(upkeep.derived_rows("open")).collect()[0].open_encounters == 1


def test_a_page_in_two_files_is_loaded_whole_and_once(spark, feed):
    page = feed_rows(0)
    for row in page:  # two part files of one table folder, and one file version
        (spark.createDataFrame([row], RECORD_SCHEMA_DDL).coalesce(1)
         .write.mode("append").parquet(f"{feed}/observation_records.parquet"))
    warehouse = Warehouse.fresh(spark, "split_page")
    for _ in range(2):
        bronze = bronze_ingest(spark, feed, OBSERVATION, warehouse, max_files_per_trigger=1)
        assert sorted(r.id for r in bronze.collect()) == ["o1", "o2"]
    spark.createDataFrame(page + feed_rows(1), RECORD_SCHEMA_DDL).coalesce(1).write.mode(
        "append").parquet(f"{feed}/observation_records.parquet")
    assert bronze_ingest(spark, feed, OBSERVATION, warehouse).count() == 3


def test_the_hourly_rollup_looks_for_no_rescued_data(spark, tmp_path, monkeypatch):
    rows = [row for index in range(len(FILES)) for row in feed_rows(index)]
    records_frame(spark, rows).write.parquet(f"{tmp_path}/observation_records.parquet")
    runs = []
    monkeypatch.setattr(jobs, "history_stream", lambda *args, **kwargs: runs.append(
        history_stream(*args, **kwargs)) or runs[-1])
    rollup = jobs.vital_sign_hourly_rollup_stream(spark, str(tmp_path))
    assert {(r.window_start.hour, r.observations, r.mean_value) for r in rollup.collect()} == {(8, 1, 80.0), (9, 1, 75.0)}
    assert "_rescued_data" not in runs[0].history().columns
