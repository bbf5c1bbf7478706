"""The schema log and the event log, on landed records made up for the tests."""

import datetime as dt
import json

import pytest

from tests.conftest import record_rows, records_frame
from wardflow.operators.quality import apply_hints, merge_nodes, merged_schema, node_paths, schema_node, schema_paths
from wardflow.plans.monitoring import MonthlyLoader
from wardflow.plans.schemas import CHANGE_TABLE, log_schema_runs
from wardflow.resources import PATIENT
from wardflow.session import new_run_dir
from wardflow.sources.tables import Warehouse

VALUES = ["null", "true", "1", "1.5", "1e3", "12345678901234567890", '"t"', "[]", "[1]", "[null]", '[{"b": 1}]',
          '{"b": null}', '{"b": {"c": 2.5}}', '["t", 1]', "{}"]


def test_merged_schemas_equal_the_schema_of_all_records(spark):
    pairs = [(i, j) for i in range(len(VALUES)) for j in range(i, len(VALUES))]
    texts = [f'{{"a": {v}}}' for v in VALUES]
    rows = [(f"{i}-{j}", texts[k]) for i, j in pairs for k in (i, j)]
    spark.createDataFrame(rows, "pair string, record string").createOrReplaceTempView("pairs_of_records")
    both = spark.sql("SELECT pair, schema_of_variant_agg(parse_json(record)) s FROM pairs_of_records GROUP BY pair")
    single = {t: merged_schema(spark.createDataFrame([(t,)], "record string")).first()[0] for t in texts}
    for row in both.collect():
        nodes = [json.loads(json.dumps(schema_node(single[texts[int(k)]]))) for k in row.pair.split("-")]
        for a, b in (nodes, nodes[::-1]):
            assert sorted(node_paths(merge_nodes(a, b))) == sorted(schema_paths(row.s)), row.pair


def test_runs_log_what_they_change_and_are_read_once(spark):
    days = [[{"id": "a", "n": 1}, "no json"], [{"id": "b", "n": 1}], [{"id": "c", "n": 2.5, "x": {"y": 1}}],
            [{"id": "d", "x": "text"}]]
    rows = [r for i, day in enumerate(days)
            for r in record_rows("Patient", day, modified_at=dt.datetime(2024, 3, 1 + i, 5), page=i)]
    warehouse = Warehouse.fresh(spark, "schema_log")
    log_schema_runs(records_frame(spark, rows[:3]), "Patient", warehouse)
    later = [r if r[2].day > 2 else (*r[:3], '{"unread": 1}') for r in rows]  # old records are not read again
    log_schema_runs(records_frame(spark, later), "Patient", warehouse)
    changes = [(r.run_date.day, r.path, r.old_type, r.new_type) for r in warehouse.read(CHANGE_TABLE).collect()]
    hints = {(1, path, None, kind) for path, kind in apply_hints([])}
    assert sorted(set(changes) - hints) == [
        (1, "id", None, "string"), (1, "n", None, "bigint"), (3, "n", "bigint", "double"),
        (3, "x", None, "struct"), (3, "x.y", None, "bigint"), (4, "x", "struct", "string"),
        (4, "x.y", "bigint", None)] and hints <= set(changes)


@pytest.mark.parametrize("repeat", [False, True])
def test_stages_account_for_every_row(spark, repeat):
    def patient(pid, day):
        return {"id": pid, "meta": {"lastUpdated": f"2024-03-{day:02d}T00:00:00Z"}}
    march = record_rows("Patient", [patient("a", 1), patient("a", 1), {"id": "b"}, "no json"],
                        modified_at=dt.datetime(2024, 3, 9))
    april = record_rows("Patient", [patient("a", 1), patient("a", 2)], modified_at=dt.datetime(2024, 4, 9))
    loader = MonthlyLoader(records_frame(spark, march + march[:1] + april), PATIENT, new_run_dir(spark, "months"))
    first = list(loader.run(dt.date(2024, 3, 1), []))
    if repeat:  # a run that is repeated replaces its own rows
        assert [e[:-1] for e in loader.run(dt.date(2024, 3, 1), [])] == [e[:-1] for e in first]
    second = list(loader.run(dt.date(2024, 4, 1), ["2024-03"]))
    counts = [e[2:8] for e in first + second]
    assert counts == [("bronze", 5, 4, 1, 0, 1), ("clean", 4, 3, 0, 1, 0), ("history", 3, 1, 1, 1, 0),
                      ("bronze", 2, 2, 0, 0, 0), ("clean", 2, 2, 0, 0, 0), ("history", 2, 1, 1, 0, 0)]
    assert all(e[8] > 0 for e in first + second)
