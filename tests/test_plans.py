"""Plan shape: filters reach the scan, gold plans stay in the JVM."""

from tests.conftest import record_rows, records_frame
from tests.golden import  PATIENTS
from wardflow.operators.bronze import bronze_rows
from wardflow.operators.flatten import flatten
from wardflow.operators.history import accepted_changes
from wardflow.plans.layers import Layers
from wardflow.resources import  OBSERVATION, PATIENT


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bronze_conform_runs_without_python(spark):
    clean = flatten(bronze_rows(records_frame(spark, record_rows("Patient", PATIENTS)), PATIENT), PATIENT)
    plan = plan_text(clean)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_flat_values_read_by_path_equal_the_conformed_ones(spark):
    # Made-up records with wrong kinds, spelled numbers and missing parts.
    records = [{"id": "a", "status": {"x": 1}, "subject": "Patient/1", "valueQuantity": {"value": -0.0}},
               '{"id": 1.50, "status": [1], "valueString": 1e3, "valueQuantity": {"value": 1e3}, "valueBoolean": "true"}',
               '{"id": "b", "code": {"coding": {"display": "x"}}, "category": [null, {}], "valueString": "{text}"}',
               '{"id": "c", "subject": {"reference": "Patient/1"}, "code": {"coding": [{"display": true}]},'
               ' "valueString": 0.0000001, "valueQuantity": {"value": "7"}, "valueBoolean": false}',
               "[1]", "broken", {"id": None}, {"id": {"a": 1}}]
    frame = records_frame(spark, record_rows("Observation", records))
    conformed, by_path = [flatten(bronze_rows(frame, OBSERVATION, load_ts="2024-03-10", keep_parsed=k), OBSERVATION)
                          .orderBy("_position").collect() for k in (False, True)]
    assert list(map(str, by_path)) == list(map(str, conformed)) and len(by_path) == 4


def test_clean_views_without_rescued_data_parse_each_record_once(spark, tmp_path):
    records_frame(spark, record_rows("Patient", PATIENTS)).write.parquet(f"{tmp_path}/patient_records.parquet")
    clean = Layers(spark, str(tmp_path), rescued=False).clean(PATIENT)
    plan = plan_text(accepted_changes(clean).select("patient_id", "updated_at", "city"))
    assert "_rescued_data" not in clean.columns
    assert plan.count("parseJson(") == 1 and "map_entries" not in plan
