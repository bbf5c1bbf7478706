"""The four clinical resource types as data: schema, key and flat columns.

One generic bronze loader, flattener and history builder serve every type; a
type differs only in the values below.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType

# Search base of the clinical REST API; landing lineage and request URLs hang off it.
DEFAULT_BASE_URL = "https://clinic-api.example.test/r4"

# The two type hints applied to every resource type: numeric quantities are doubles.
HINT_FIELDS_DDL = (
    "valueQuantity STRUCT<value: DOUBLE>, "
    "component ARRAY<STRUCT<valueQuantity: STRUCT<value: DOUBLE>>>"
)

# Declared fields read downstream, per type, in column order.
PATIENT_DDL = (
    "id STRING, meta STRUCT<lastUpdated: STRING>, "
    "name ARRAY<STRUCT<family: STRING, given: ARRAY<STRING>>>, "
    "birthDate STRING, gender STRING, active BOOLEAN, deceasedBoolean BOOLEAN, "
    "maritalStatus STRUCT<text: STRING>, telecom ARRAY<STRUCT<value: STRING>>, "
    "address ARRAY<STRUCT<city: STRING, state: STRING, country: STRING, postalCode: STRING>>, "
    "communication ARRAY<STRUCT<language: STRUCT<text: STRING>>>"
)
ENCOUNTER_DDL = (
    "id STRING, meta STRUCT<lastUpdated: STRING>, status STRING, "
    "subject STRUCT<reference: STRING>, "
    "participant ARRAY<STRUCT<individual: STRUCT<reference: STRING>>>, "
    "class STRUCT<display: STRING>, type ARRAY<STRUCT<text: STRING>>, "
    "reasonCode ARRAY<STRUCT<coding: ARRAY<STRUCT<display: STRING>>>>, "
    "hospitalization STRUCT<admitSource: STRUCT<coding: ARRAY<STRUCT<display: STRING>>>, "
    "dischargeDisposition: STRUCT<coding: ARRAY<STRUCT<display: STRING>>>>, "
    "period STRUCT<start: STRING, end: STRING>"
)
CONDITION_DDL = (
    "id STRING, meta STRUCT<lastUpdated: STRING>, "
    "subject STRUCT<reference: STRING>, encounter STRUCT<reference: STRING>, "
    "clinicalStatus STRUCT<coding: ARRAY<STRUCT<code: STRING>>>, "
    "verificationStatus STRUCT<coding: ARRAY<STRUCT<code: STRING>>>, "
    "severity STRUCT<coding: ARRAY<STRUCT<display: STRING>>>, "
    "code STRUCT<coding: ARRAY<STRUCT<display: STRING>>>, "
    "onsetDateTime STRING, recordedDate STRING"
)
OBSERVATION_DDL = (
    "id STRING, meta STRUCT<lastUpdated: STRING>, status STRING, "
    "subject STRUCT<reference: STRING>, encounter STRUCT<reference: STRING>, "
    "category ARRAY<STRUCT<coding: ARRAY<STRUCT<display: STRING>>>>, "
    "code STRUCT<coding: ARRAY<STRUCT<display: STRING>>>, "
    "effectiveDateTime STRING, issued STRING, "
    "valueQuantity STRUCT<value: DOUBLE>, valueString STRING, valueBoolean BOOLEAN, "
    "component ARRAY<STRUCT<valueQuantity: STRUCT<value: DOUBLE>>>"
)


@dataclass(frozen=True)
class ResourceSpec:
    """Everything that differs between resource types."""

    name: str
    declared_ddl: str
    key: str
    # (flat column, path into the bronze struct, kind); kind is one of
    # string, timestamp, date, boolean, double.
    columns: tuple[tuple[str, str, str], ...]

    @property
    def lower(self) -> str:
        return self.name.lower()

    @property
    def records_table(self) -> str:
        return f"{self.lower}_records"

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.lower}"

    @property
    def silver_table(self) -> str:
        return f"silver_{self.lower}"

    @property
    def schema(self) -> StructType:
        """Declared schema with the hints applied: a hint replaces or adds a field."""
        declared = StructType.fromDDL(self.declared_ddl)
        hints = StructType.fromDDL(HINT_FIELDS_DDL)
        fields = []
        hinted = {f.name: f for f in hints.fields}
        for field in declared.fields:
            fields.append(hinted.pop(field.name, field))
        fields.extend(hinted.values())
        return StructType(fields)

    @property
    def flat_columns(self) -> list[str]:
        return [c for c, _, _ in self.columns]

    @property
    def tracked_content(self) -> list[str]:
        """Flat columns other than the key and the sequence column."""
        return [c for c, _, _ in self.columns if c not in (self.key, "updated_at")]


PATIENT = ResourceSpec("Patient", PATIENT_DDL, "patient_id", (
    ("patient_id", "id", "string"),
    ("updated_at", "meta.lastUpdated", "timestamp"),
    ("last_name", "name[0].family", "string"),
    ("first_name", "name[0].given[0]", "string"),
    ("birth_date", "birthDate", "date"),
    ("gender", "gender", "string"),
    ("is_active", "active", "boolean"),
    ("is_deceased", "deceasedBoolean", "boolean"),
    ("marital_status", "maritalStatus.text", "string"),
    ("primary_phone_or_email", "telecom[0].value", "string"),
    ("city", "address[0].city", "string"),
    ("state", "address[0].state", "string"),
    ("country", "address[0].country", "string"),
    ("postal_code", "address[0].postalCode", "string"),
    ("primary_language", "communication[0].language.text", "string"),
))

ENCOUNTER = ResourceSpec("Encounter", ENCOUNTER_DDL, "encounter_id", (
    ("encounter_id", "id", "string"),
    ("updated_at", "meta.lastUpdated", "timestamp"),
    ("status", "status", "string"),
    ("patient_reference", "subject.reference", "string"),
    ("practitioner_reference", "participant[0].individual.reference", "string"),
    ("encounter_class", "class.display", "string"),
    ("encounter_type", "type[0].text", "string"),
    ("primary_reason", "reasonCode[0].coding[0].display", "string"),
    ("admit_source", "hospitalization.admitSource.coding[0].display", "string"),
    ("discharge_disposition", "hospitalization.dischargeDisposition.coding[0].display", "string"),
    ("admission_time", "period.start", "timestamp"),
    ("discharge_time", "period.end", "timestamp"),
))

CONDITION = ResourceSpec("Condition", CONDITION_DDL, "condition_id", (
    ("condition_id", "id", "string"),
    ("updated_at", "meta.lastUpdated", "timestamp"),
    ("patient_reference", "subject.reference", "string"),
    ("encounter_reference", "encounter.reference", "string"),
    ("clinical_status", "clinicalStatus.coding[0].code", "string"),
    ("verification_status", "verificationStatus.coding[0].code", "string"),
    ("severity", "severity.coding[0].display", "string"),
    ("condition_name", "code.coding[0].display", "string"),
    ("onset_time", "onsetDateTime", "timestamp"),
    ("recorded_time", "recordedDate", "timestamp"),
))

OBSERVATION = ResourceSpec("Observation", OBSERVATION_DDL, "observation_id", (
    ("observation_id", "id", "string"),
    ("updated_at", "meta.lastUpdated", "timestamp"),
    ("status", "status", "string"),
    ("patient_reference", "subject.reference", "string"),
    ("encounter_reference", "encounter.reference", "string"),
    ("category_name", "category[0].coding[0].display", "string"),
    ("observation_name", "code.coding[0].display", "string"),
    ("effective_timestamp", "effectiveDateTime", "timestamp"),
    ("issued_timestamp", "issued", "timestamp"),
    ("value_numeric", "valueQuantity.value", "double"),
    ("value_text", "valueString", "string"),
    ("value_boolean", "valueBoolean", "boolean"),
))

# The fetch order of the crawler, and the order every per-type report lists types in.
RESOURCE_TYPES = ("Patient", "Encounter", "Observation", "Condition")
SPECS = {s.name: s for s in (PATIENT, ENCOUNTER, CONDITION, OBSERVATION)}

# Lineage columns that pass through every stage but never open a history version.
LINEAGE_COLUMNS = ("extraction_timestamp", "api_url_or_params", "_rescued_data")


def spec_for(resource_type: str) -> ResourceSpec:
    return SPECS[resource_type]


def lineage_url(resource_type: str, base_url: str = DEFAULT_BASE_URL) -> str:
    """The constant lineage URL bronze stamps on each row of a type."""
    return f"{base_url.rstrip('/')}/{resource_type}/_history"
