import datetime as dt
import json

from wardflow.plans import core

NOON = dt.datetime(2024, 3, 1, 12)
SCHEMA = ("response_id bigint, run_id bigint, resource_type string, fetch_date date, page int, "
          "url string, status_code int, fetched_at timestamp, body string")


def page(response_id, run_id, resource_type, number, fetched_at, resources, more=False):
    links = [{"relation": "next", "url": "more"}] if more else []
    body = {"resourceType": "Bundle", "link": links, "entry": [{"resource": r} for r in resources]}
    return (response_id, run_id, resource_type, NOON.date(), number, "url", 200, fetched_at,
            json.dumps(body))


def observation(key, text, updated="2024-03-01T08:00:00Z"):
    return {"resourceType": "Observation", "id": key, "meta": {"lastUpdated": updated},
            "subject": {"reference": "Patient/p1"}, "valueString": text}


def test_components_of_panel_observations(spark, tmp_path):
    # Records made up for the test.
    old = observation("o1", None) | {"component": [{"code": {"text": "replaced"}}]}
    new = observation("o1", None, "2024-03-02T08:00:00Z") | {"component": [
        {"code": {"text": " systolic "}, "valueQuantity": {"value": 120, "unit": "mmHg"}},
        {"code": {"text": 7}, "valueQuantity": {"value": "80"}}, "no object", None]}
    others = [observation("o2", None) | {"component": value} for value in ([], "text", {"a": 1})]
    rows = [("vol/Observation/date=2024-03-01/page_1.json", i, NOON, json.dumps(r))
            for i, r in enumerate([old, new, *others, observation("o3", "plain")])]
    (spark.createDataFrame(rows, "file_path string, position int, modified_at timestamp, record string")
     .write.parquet(f"{tmp_path}/observation_records.parquet"))
    found = core.gold_observation_components(spark, str(tmp_path)).orderBy("component_index").select(
        "observation_id", "component_index", "patient_id", "component_name", "value_numeric", "unit")
    assert [tuple(r) for r in found.collect()] == [
        ("o1", 0, "p1", " systolic ", 120.0, "mmHg"), ("o1", 1, "p1", "7", None, None),
        ("o1", 2, "p1", None, None, None), ("o1", 3, "p1", None, None, None)]
