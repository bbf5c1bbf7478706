import json

import pytest

from tests.conftest import record_rows, records_frame
from wardflow.operators.bronze import bronze_rows, public_columns
from wardflow.operators.quality import stage_counts
from wardflow.operators.rescue import _node_text
from wardflow.resources import OBSERVATION, PATIENT

BASE = {"id": "o1", "meta": {"lastUpdated": "2024-03-02T01:00:00Z"}}


def bronze_of(spark, spec, resources):
    df = records_frame(spark, record_rows(spec.name, resources))
    return public_columns(bronze_rows(df, spec, load_ts="2024-03-10 00:00:00")).collect()


@pytest.mark.parametrize("fragment, check, rescued", [
    ({"note": "x"}, lambda r: r.status is None, {"note": "x"}),
    ({"valueQuantity": {"value": 7, "unit": "kg"}}, lambda r: r.valueQuantity.value == 7.0,
     {"valueQuantity.unit": "kg"}),
    ({"valueQuantity": {"value": "high"}}, lambda r: r.valueQuantity.value is None,
     {"valueQuantity.value": "high"}),
    ({"valueQuantity": {"value": "7.5"}}, lambda r: r.valueQuantity.value is None,
     {"valueQuantity.value": "7.5"}),
    ({"category": "lab"}, lambda r: r.category is None, {"category": "lab"}),
    ({"Status": "final"}, lambda r: r.status is None, {"Status": "final"}),
    ({"status": None}, lambda r: r.status is None, None),
    ({}, lambda r: r.status is None, None),
    ({"status": "final"}, lambda r: r.status == "final", None),
    ({"valueBoolean": "true"}, lambda r: r.valueBoolean is None, {"valueBoolean": "true"}),
    ({"category": [{"coding": [{"display": "Vital", "system": "s"}]}]},
     lambda r: r.category[0].coding[0].display == "Vital", {"category[0].coding[0].system": "s"}),
])
def test_rescue_cases(spark, fragment, check, rescued):
    [row] = bronze_of(spark, OBSERVATION, [{**BASE, **fragment}])
    assert check(row)
    assert (json.loads(row._rescued_data) if row._rescued_data else None) == rescued
    assert row.id == "o1"


def test_the_rescue_flag_says_whether_anything_was_rescued(spark):
    # Made up for the test: misfits and unknown fields at every depth, nulls, and text that is no JSON.
    records = ["{", "[]", "null", "{}", '{"id": null}', '{"x": null}', '{"id": {}}', '{"id": 1.50}', '{"meta": []}',
               '{"meta": {"lastUpdated": "a"}}', '{"meta": {"x": null}}', '{"category": [null, {"coding": []}]}',
               '{"category": [{"coding": [{"display": "a"}, "b"]}]}', '{"valueQuantity": {"value": "1"}}',
               '{"component": [{"valueQuantity": {"value": 1.50}}]}', '{"component": [{"valueQuantity": {"unit": "g"}}]}']
    frame = records_frame(spark, record_rows("Observation", records))
    bronze = bronze_rows(frame, OBSERVATION, flag_rescued=True)
    found = bronze.select("_record", "_has_rescued", "_rescued_data").collect()
    assert {r._record: r._has_rescued for r in found} == {r._record: r._rescued_data is not None for r in found}
    assert len(found) == len(records) and {r._has_rescued for r in found} == {True, False}


def test_stage_counts_build_no_rescued_text(spark, capsys):
    rows = record_rows("Observation", [BASE, BASE, {**BASE, "note": "x"}, {"id": "o2"}, {"note": "y"}])
    frame = records_frame(spark, rows)
    counts = stage_counts(frame, bronze_rows(frame, OBSERVATION, flag_rescued=True), "Observation")
    assert counts.collect() == stage_counts(frame, bronze_rows(frame, OBSERVATION), "Observation").collect()
    assert counts.first()[1:] == (5, 5, 0, 1, 1, 2, 4, 2, 1, 1)
    counts.explain()
    assert "map_from_entries" not in capsys.readouterr().out


def test_rescued_keys_are_sorted_and_numbers_fit_strings(spark):
    patient = {"id": 7, "zeta": 1, "alpha": {"b": [1, 2]}, "address": [{"postalCode": 1234, "use": "home"}]}
    [row] = bronze_of(spark, PATIENT, [patient])
    assert row.id == "7" and row.address[0].postalCode == "1234"
    assert list(json.loads(row._rescued_data)) == ["address[0].use", "alpha", "zeta"]
    assert json.loads(row._rescued_data)["alpha"] == {"b": [1, 2]}


def test_not_json_gives_null_fields_and_dollar_path(spark):
    rows = bronze_of(spark, PATIENT, ['{"id":"p1","meta":{"lastUp', "<html>upstream error</html>",
                                      "[1,2]", {"id": "p2"}])
    bad = [r for r in rows if r.id is None]
    assert len(bad) == 3
    assert {json.loads(r._rescued_data)["$"] for r in bad} == {
        '{"id":"p1","meta":{"lastUp', "<html>upstream error</html>", "[1,2]"}
    assert [r.id for r in rows if r.id is not None] == ["p2"]


def test_misfit_in_one_record_leaves_page_neighbours_alone(spark):
    rows = bronze_of(spark, PATIENT, [{"id": "a", "name": "plain"}, {"id": "b", "name": [{"family": "F"}]}])
    by_id = {r.id: r for r in rows}
    assert by_id["a"].name is None and json.loads(by_id["a"]._rescued_data) == {"name": "plain"}
    assert by_id["b"].name[0].family == "F" and by_id["b"]._rescued_data is None


def test_copies_of_an_element_are_read_once(spark):
    rows = record_rows("Patient", [{"id": "a"}, {"id": "b"}])
    df = records_frame(spark, rows + rows[:1])
    assert bronze_rows(df, PATIENT).count() == 2
    assert bronze_rows(df, PATIENT, dedup=False).count() == 3


def test_date_and_lineage_columns(spark):
    [row] = bronze_of(spark, PATIENT, [{"id": "a"}])
    assert str(row.date) == "2024-03-01"
    assert row.api_url_or_params.endswith("/Patient/_history")
    assert str(row.extraction_timestamp) == "2024-03-10 00:00:00"


def test_conflicting_versions_and_delivery_counts(spark):
    from wardflow.operators.quality import conflicting, delivery_counts

    # Invented deliveries: version a arrives with two contents; version b twice with the
    # same content spelled differently, which counts as a text conflict in delivery counts
    # but not as a content conflict.
    first = record_rows("Patient", [{"id": "a", "meta": {"lastUpdated": "2024-03-01T00:00:00Z"},
                                     "gender": "male"},
                                    {"id": "b", "meta": {"lastUpdated": "2024-03-01T00:00:00Z"}}])
    later = record_rows("Patient", [{"meta": {"lastUpdated": "2024-03-01T00:00:00+00:00"}, "id": "a",
                                     "gender": "female"},
                                    '{"id":"b","meta":{"lastUpdated":"2024-03-01T00:00:00Z"}}'],
                        modified_at=first[0][2].replace(day=3), page=2)
    df = records_frame(spark, first + later + first[:1])
    raw = bronze_rows(df, PATIENT, dedup=False)
    [row] = conflicting(raw, "Patient").collect()
    assert (row.id, row.variants, row.rows) == ("a", 2, 3)
    assert json.loads(row.kept_record)["gender"] == "female"
    [counts] = delivery_counts(raw, "Patient").collect()
    assert (counts.landed_rows, counts.exact_repeats, counts.versions,
            counts.repeated_deliveries, counts.conflicting_versions) == (5, 1, 2, 2, 2)


def test_equal_paths_of_different_fields_keep_both_values(spark):
    record = '{"id": "p1", "maritalStatus.code": "M", "maritalStatus": {"code": "S"}, "x": 1}'
    rows = bronze_rows(records_frame(spark, record_rows("Patient", [record])), PATIENT)
    rescued = json.loads(rows.first()["_rescued_data"])
    assert sorted(rescued["maritalStatus.code"]) == ["M", "S"] and rescued["x"] == 1


def test_numbers_keep_their_spelling(spark):
    numbers = ["1.50", "1e3", "-0", "0.0", "12.5E-07", "7", "-3.25", "0.1234567890123456789", "1234567890" * 5]
    records = [f'{{"id": {n}, "status": "it said: 2.0, ok", "note": {{"n": [{n}, "x\\" 1.0 "]}}, '
               f'"valueQuantity": {{"value": {n}}}, "valueBoolean": {n}, "category": {n}}}' for n in numbers]
    rows = {r.id: r for r in bronze_of(spark, OBSERVATION, records)}
    assert set(rows) == set(numbers)
    for number, row in rows.items():
        assert row.status == "it said: 2.0, ok" and row.valueQuantity.value == float(number)
        assert row._rescued_data == (f'{{"category":{number},"note":{{"n":[{number},"x\\" 1.0 "]}},'
                                     f'"valueBoolean":{number}}}')


def test_marking_numbers_makes_no_broken_record_whole(spark):
    broken = ['{"id": 01, "x": 1.0}', '{"id": 1.0 2}', '{"id": "a", "x": 1.0', '{1.0: "a", "b": 2.0}']
    assert [r.id for r in bronze_of(spark, OBSERVATION, broken)] == [None] * 4


def test_conforming_copies_no_value_to_bind_it():
    # transform() copies what its function returns, so a record was copied once for each level around it.
    text = _node_text("v", OBSERVATION.schema, "")
    assert "reduce(array()" in text and "transform(array(" not in text
