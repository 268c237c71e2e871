import datetime as dt

from carepulse.operators import staging
from rows import chronic_codes, raw

AS_OF = dt.date(2025, 4, 6)


def test_patients_latest_version_wins_and_age_ignores_birthday(spark):
    df = raw(spark, "patients", [
        {"patient_id": "p1", "birth_date": "1960-12-31", "given_name": "Ann",
         "postal_code": "02139", "state": " ma ", "gender": "FEMALE",
         "_ingested_at": "2026-01-01T00:00:00.000000"},
        {"patient_id": "p1", "birth_date": "1960-12-31", "given_name": "Anne",
         "postal_code": "02139", "_ingested_at": "2026-02-01T00:00:00.000000"},
        {"patient_id": "p1", "given_name": "Null time", "_ingested_at": "not a time"},
        {"patient_id": "p2", "postal_code": "45202", "given_name": ""},
        {"patient_id": "p3", "postal_code": None, "given_name": ""},
        {"patient_id": "p4", "postal_code": " 45202", "given_name": ""},
    ])
    out = {r.patient_id: r for r in staging.stage_patients(df, AS_OF).collect()}
    assert len(out) == 4
    assert out["p1"].first_name == "Anne" and out["p1"].age_years == 65
    assert out["p1"].urban_rural_classification == "urban"
    assert out["p2"].urban_rural_classification == "suburban"
    assert out["p3"].urban_rural_classification == "rural"
    assert out["p4"].urban_rural_classification == "rural"
    assert out["p4"].postal_code == "45202" and out["p4"].zip3 == "452"
    assert out["p2"].first_name is None


def test_conditions_filters_and_chronic_flag(spark):
    df = raw(spark, "conditions", [
        {"condition_id": "c1", "patient_id": "p", "clinical_status": "active",
         "verification_status": None, "code_system": "icd-10-cm", "code": "E11"},
        {"condition_id": "c2", "patient_id": "p", "clinical_status": "active",
         "verification_status": "refuted", "code_system": "icd-10-cm", "code": "E11"},
        {"condition_id": "c3", "patient_id": "p", "clinical_status": "Active",
         "verification_status": "unconfirmed", "code_system": "ICD10", "code": "E11"},
        {"condition_id": "c4", "patient_id": "p", "clinical_status": "resolved",
         "verification_status": "confirmed", "code_system": "icd-10-cm", "code": "E11.9",
         "onset_datetime": "2019-02-30"},
        {"condition_id": "c5", "patient_id": "p", "clinical_status": "active",
         "verification_status": "confirmed", "code_system": "http://snomed.info/sct",
         "code": "44054006", "onset_datetime": "2019-03"},
        {"condition_id": "c6", "patient_id": "p", "clinical_status": " active",
         "verification_status": "confirmed", "code_system": "icd-10-cm", "code": "I10"},
    ])
    out = {r.condition_id: r for r in
           staging.stage_conditions(df, chronic_codes(spark)).collect()}
    assert set(out) == {"c3", "c4", "c5"}
    assert out["c3"].is_chronic_condition is True
    assert out["c4"].is_chronic_condition is False and out["c4"].onset_datetime is None
    assert out["c5"].is_chronic_condition is None and out["c5"].snomed_code == "44054006"
    assert out["c5"].onset_month == dt.date(2019, 3, 1)
    assert out["c4"].condition_category == "diabetes_t2"
    assert out["c5"].condition_category == "other"


def test_encounter_flags(spark):
    df = raw(spark, "encounters", [
        {"encounter_id": "e1", "patient_id": "p", "status": "finished", "class_code": "EMER",
         "type_display": "Minor TRAUMA", "period_start": "2025-04-05T06:59:00",
         "period_end": "2025-04-05T07:01:00"},
        {"encounter_id": "e2", "patient_id": "p", "status": "Finished", "class_code": "EMER",
         "type_display": "Cough", "period_start": "2024-04-06T07:00:00"},
        {"encounter_id": "e3", "patient_id": "p", "status": "finished", "class_code": " EMER",
         "type_display": "Cough", "period_start": "2024-04-05T17:59:00"},
        {"encounter_id": "e4", "patient_id": "p", "status": "finished", "class_code": "EMER",
         "type_display": None, "period_start": "2026-01-01T18:00:00"},
        {"encounter_id": "e5", "patient_id": "p", "status": "in-progress", "class_code": "AMB",
         "period_start": "2025-01-01T10:00:00"},
        {"encounter_id": "e6", "patient_id": "p", "status": "finished", "class_code": "AMB",
         "period_start": "unknown"},
    ])
    out = {r.encounter_id: r for r in staging.stage_encounters(df, AS_OF).collect()}
    assert set(out) == {"e1", "e2", "e3", "e4"}
    assert [out[e].is_after_hours for e in ("e1", "e2", "e3", "e4")] == [True, False, False, True]
    assert out["e1"].is_potentially_preventable_ed is False
    assert out["e2"].is_potentially_preventable_ed is True
    assert out["e3"].class_code == "EMER"
    assert out["e3"].is_potentially_preventable_ed is False  # the raw class is padded
    assert out["e4"].is_potentially_preventable_ed is None
    assert [out[e].is_last_12mo for e in ("e3", "e2", "e4")] == [False, True, True]
    assert out["e1"].encounter_length_hours == 1 and out["e2"].encounter_length_hours is None
    assert out["e1"].is_weekend_encounter is True  # 2025-04-05 is a Saturday


def test_medication_class_and_beers(spark):
    df = raw(spark, "medication_requests", [
        {"medication_request_id": "m1", "patient_id": "p", "status": "active", "intent": "order",
         "medication_display": "Sitagliptin / Simvastatin 100/40 MG",
         "authored_on": "2025-01-01"},
        {"medication_request_id": "m2", "patient_id": "p", "status": "completed",
         "intent": "Order", "medication_display": None},
        {"medication_request_id": "m3", "patient_id": "p", "status": "on-hold",
         "intent": "filler-order", "medication_display": "ZOLPIDEM 10 MG"},
        {"medication_request_id": "m4", "patient_id": "p", "status": "draft", "intent": "order",
         "medication_display": "Metformin"},
        {"medication_request_id": "m5", "patient_id": "p", "status": "active",
         "intent": "proposal", "medication_display": "Metformin"},
    ])
    out = {r.medication_request_id: r for r in staging.stage_medications(df, AS_OF).collect()}
    assert set(out) == {"m1", "m2", "m3"}
    assert out["m1"].medication_class == "antidiabetic" and out["m1"].is_beers_criteria_med is False
    assert out["m2"].medication_class == "other" and out["m2"].is_beers_criteria_med is None
    assert out["m3"].is_beers_criteria_med is True
    assert out["m1"].is_last_12mo is True and out["m2"].is_last_12mo is None


def test_observations_drop_and_parse(spark):
    df = raw(spark, "observations", [
        {"observation_id": "o1", "patient_id": "p", "status": "FINAL", "loinc_code": " 4548-4 ",
         "effective_datetime": "2024-01-15", "value_quantity": " 7.1 ", "value_unit": "%"},
        {"observation_id": "o2", "patient_id": "p", "status": "final", "loinc_code": "718-7",
         "effective_datetime": "2024-01-15", "value_quantity": "<5.0"},
        {"observation_id": "o3", "patient_id": "p", "status": None,
         "effective_datetime": "2024-01-15"},
        {"observation_id": "o4", "patient_id": "p", "status": "cancelled",
         "effective_datetime": "2024-01-15"},
        {"observation_id": "o5", "patient_id": "p", "status": "final",
         "effective_datetime": "N/A"},
        {"observation_id": "o6", "patient_id": "p", "status": "final", "value_unit": "mg/dL",
         "effective_datetime": "2024-01-15T10:00:00+02:00"},
    ])
    out = {r.observation_id: r for r in staging.stage_observations(df).collect()}
    assert set(out) == {"o1", "o2", "o6"}
    assert out["o1"].value_quantity == 7.1 and out["o1"].status == "final"
    assert out["o1"].observation_category == "other"  # the raw code is padded
    assert out["o2"].value_quantity is None and out["o2"].observation_category == "sdoh_screening"
    assert out["o6"].observation_category == "lab_result"
    assert out["o6"].effective_datetime == dt.datetime(2024, 1, 15, 10, 0)
