"""Golden resources: small invented records covering the edge cases of each stage."""

PATIENTS = [
    {"id": "p1", "meta": {"lastUpdated": "2024-03-01T08:00:00Z"},
     "name": [{"family": "Sample", "given": ["Ada", "N"]}, {"family": "Alias"}],
     "birthDate": "2000-03-10", "gender": "female", "active": True, "deceasedBoolean": False,
     "maritalStatus": {"text": "Single"}, "telecom": [{"value": "555-0100"}],
     "address": [{"city": "Leeds", "state": "WY", "country": "GB", "postalCode": "01234"}],
     "communication": [{"language": {"text": "English"}}]},
    {"id": "p1", "meta": {"lastUpdated": "2024-03-03T08:00:00Z"}, "birthDate": "2000-03-10",
     "gender": "female", "address": [{"city": "York"}]},
    {"id": "p1", "meta": {"lastUpdated": "2024-03-02T08:00:00Z"}, "birthDate": "2000-03-10",
     "gender": "female", "address": [{"city": "Hull"}]},
    {"id": "p1", "meta": {"lastUpdated": "2024-03-03T08:00:00Z"}, "birthDate": "2000-03-10",
     "gender": "female", "address": [{"city": "York"}]},
    {"id": "p2", "meta": {"lastUpdated": "2024-03-01T09:00:00Z"}, "name": [], "birthDate": "1974",
     "gender": "male"},
    {"meta": {"lastUpdated": "2024-03-01T09:00:00Z"}, "gender": "other"},
    {"id": "p3", "gender": "unknown"},
]

ENCOUNTERS = [
    {"id": "e1", "meta": {"lastUpdated": "2024-03-02T01:00:00Z"}, "status": "finished",
     "subject": {"reference": "Patient/p1"},
     "participant": [{"individual": {"reference": "Practitioner/d1"}}],
     "class": {"display": "emergency"}, "type": [{"text": "Visit"}],
     "reasonCode": [{"coding": [{"display": "Wheeze"}]}],
     "hospitalization": {"admitSource": {"coding": [{"display": "Referral"}]},
                         "dischargeDisposition": {"coding": [{"display": "Home"}]}},
     "period": {"start": "2024-03-01T23:50:00Z", "end": "2024-03-02T00:10:00Z"}},
    {"id": "e2", "meta": {"lastUpdated": "2024-03-04T11:00:00Z"}, "subject": {"reference": "Patient/p2"},
     "period": {"start": "2024-03-04T10:00:00Z"}},
    {"id": "e3", "meta": {"lastUpdated": "2024-03-06T10:00:00Z"}, "subject": {"reference": "Patient/ghost"},
     "period": {"start": "2024-03-05T20:00:00-05:00", "end": "2024-03-06T09:00:00Z"}},
    {"id": "e4", "meta": {"lastUpdated": "2024-03-07T10:00:00Z"}, "subject": {"reference": "urn:uuid:1"},
     "period": {"start": "2024-03-07", "end": "2024-03-05"}},
]

CONDITIONS = [
    {"id": "c1", "meta": {"lastUpdated": "2024-03-02T01:00:00Z"}, "subject": {"reference": "Patient/p1"},
     "encounter": {"reference": "Encounter/e1"}, "clinicalStatus": {"coding": [{"code": "active"}]},
     "verificationStatus": {"coding": [{"code": "confirmed"}]},
     "severity": {"coding": [{"display": "Mild"}]}, "code": {"coding": [{"display": "Asthma"}]},
     "onsetDateTime": "2024-02-28T00:00:00Z", "recordedDate": "2024-03-02"},
    {"id": "c1", "meta": {"lastUpdated": "2024-03-05T01:00:00Z"}, "encounter": {"reference": "Encounter/e1"},
     "clinicalStatus": {"coding": [{"code": "resolved"}]}, "code": {"coding": [{"display": "Asthma"}]}},
    {"id": "c2", "meta": {"lastUpdated": "2024-03-02T01:00:00Z"}, "encounter": {"reference": "Encounter/e1"},
     "clinicalStatus": {"coding": [{"code": "active"}]}, "code": {"coding": [{"display": "Fever"}]}},
    {"id": "c3", "meta": {"lastUpdated": "2024-03-02T01:00:00Z"}, "subject": {"reference": "Patient/p2"},
     "code": {"coding": [{"display": "Gout"}]}},
]

OBSERVATIONS = [
    {"id": "o1", "meta": {"lastUpdated": "2024-03-02T01:00:00Z"}, "status": "final",
     "subject": {"reference": "Patient/p1"}, "encounter": {"reference": "Encounter/e1"},
     "category": [{"coding": [{"display": "Vital Signs"}]}], "code": {"coding": [{"display": "Weight"}]},
     "effectiveDateTime": "2024-03-01T23:55:00Z", "issued": "2024-03-02T00:00:00Z",
     "valueQuantity": {"value": 72.5, "unit": "kg"}},
    {"id": "o2", "meta": {"lastUpdated": "2024-03-02T01:00:00Z"}, "subject": {"reference": "Patient/ghost"},
     "valueString": "clear"},
    {"id": "o3", "meta": {"lastUpdated": "2024-03-02T01:00:00Z"},
     "subject": {"reference": "Patient/p2/_history/4"}, "valueBoolean": False},
    {"id": "o4", "meta": {"lastUpdated": "2024-03-02T01:00:00Z"}, "subject": {"reference": "Patient/p1"},
     "component": [{"valueQuantity": {"value": 120}}]},
]
