"""Jobs about persons and stays on a few records made up for these tests."""

import datetime as dt

import pytest

from tests.conftest import record_rows, records_frame
from wardflow.plans import registry, stays
from wardflow.resources import CONDITION, ENCOUNTER, OBSERVATION, PATIENT


def resource(id, updated="2024-03-01T00:00:00Z", **fields):
    return {"id": id, "meta": {"lastUpdated": updated}, **fields}


def person(id, updated, family, given, born, **fields):
    return resource(id, updated, name=[{"family": family, "given": [given]}], birthDate=born, **fields)


def of(patient, encounter=None):
    return {"subject": {"reference": f"Patient/{patient}"},
            **({"encounter": {"reference": f"Encounter/{encounter}"}} if encounter else {})}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("clinic"))
    tables = {
        PATIENT: [person("a", "2024-01-01T00:00:00Z", "Orr", "Kim", "1930-05-01", gender="other"),
                  person("a", "2024-02-01T00:00:00Z", "Orr", "Kim", "1930-05-01"),
                  person("b", "2024-01-05T00:00:00Z", " ORR", "kim ", "1930-05-01", gender="female"),
                  person("c", "2024-01-05T00:00:00Z", "Lee", "Sam", "1990-05-01")],
        ENCOUNTER: [resource("e1", **of("a"), period={"start": "2024-01-15T10:00:00Z",
                                                      "end": "2024-01-17T09:00:00Z"}),
                    resource("e2", **of("a"), period={"start": "2023-01-01T00:00:00Z"}),
                    resource("e3", **of("nobody"))],
        CONDITION: [resource("k1", **of("a", "e1"), code={"text": "Flu"}),
                    resource("k2", **of("a", "e1"), code={"text": "Flu"}),
                    resource("k3", **of("c", "gone"), code={"text": "Flu"})],
        OBSERVATION: [resource("o1", **of("a", "e1"), effectiveDateTime="2024-01-16T00:00:00Z",
                               valueQuantity={"value": 5, "unit": "kg"}),
                      resource("o2", **of("b"), effectiveDateTime="2024-01-20T00:00:00Z",
                               valueQuantity={"value": 7, "unit": "KG"}),
                      resource("o3", **of("a"), effectiveDateTime="2024-01-19T23:00:00Z"),
                      resource("o4", **of(""), valueQuantity={"value": 9})],
    }
    for spec, rows in tables.items():
        records_frame(spark, record_rows(spec.name, rows)).write.parquet(
            f"{folder}/{spec.name.lower()}_records.parquet")
    return folder


def rows(df, key):
    return {r[key]: r for r in df.collect()}


def test_merge_candidates_show_normalized_evidence(spark, data_dir):
    [pair] = registry.patient_duplicate_merge_candidates(spark, data_dir).collect()
    assert tuple(pair) == ("a", "b", "a", None, "orr", "kim", dt.date(1930, 5, 1))


def test_merged_master_takes_the_latest_known_value_and_all_records(spark, data_dir):
    merged = rows(registry.merged_patient_master(spark, data_dir), "cluster_id")
    assert set(merged) == {"a", "c"}
    assert (merged["a"].patients, merged["a"].last_name, merged["a"].gender) == (2, "Orr", "female")
    assert tuple(merged["a"][-3:]) == (2, 2, 3) and tuple(merged["c"][-3:]) == (0, 1, 0)


def test_timeline_numbers_each_patients_events(spark, data_dir):
    events = sorted((r.patient_id, r.event_no, r.event_type, r.resource_id)
                    for r in registry.patient_timeline(spark, data_dir).collect())
    assert events == [("a", 1, "admission", "e2"), ("a", 2, "admission", "e1"),
                      ("a", 3, "observation", "o1"), ("a", 4, "discharge", "e1"),
                      ("a", 5, "observation", "o3"), ("b", 1, "observation", "o2")]


def test_fanout_counts_repeated_conditions(spark, data_dir):
    report = rows(stays.encounter_condition_fanout_report(spark, data_dir), "encounter_id")
    assert {k: tuple(r[2:]) for k, r in report.items()} == {
        "e1": (2, 2, 1), "e2": (0, 1, 0), "e3": (0, 1, 0)}


def test_star_schema_ties_stays_to_the_valid_patient_version(spark, data_dir):
    facts = rows(stays.encounter_star_schema(spark, data_dir), "encounter_id")
    first = dt.datetime(2024, 1, 1)
    assert [facts[e].patient_valid_from for e in ("e1", "e2", "e3")] == [first, first, None]
    assert (facts["e1"].conditions, facts["e1"].observations, facts["e2"].conditions) == (2, 1, 0)


def test_units_that_differ_in_case_are_told_apart(spark, data_dir):
    profile = rows(stays.observation_unit_profile(spark, data_dir), "unit")
    assert {u: (r.observations, r.min_value, r.units_of_name) for u, r in profile.items()} == {
        "kg": (1, 5.0, 2), "KG": (1, 7.0, 2), None: (1, 9.0, 2)}
