"""Declared schemas of every input table; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S, B = T.StringType(), T.BooleanType()


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, S) for n in names]


_TAIL = _strings("_ingested_at", "_raw")

PATIENTS = T.StructType(
    _strings("patient_id", "family_name", "given_name", "birth_date", "gender", "postal_code",
             "city", "state") + [T.StructField("active", B)] + _TAIL)
CONDITIONS = T.StructType(
    _strings("condition_id", "patient_id", "clinical_status", "verification_status",
             "code_system", "code", "display", "onset_datetime", "recorded_date") + _TAIL)
OBSERVATIONS = T.StructType(
    _strings("observation_id", "patient_id", "status", "loinc_code", "display",
             "effective_datetime", "value_quantity", "value_unit", "value_code",
             "value_display", "interpretation") + _TAIL)
ENCOUNTERS = T.StructType(
    _strings("encounter_id", "patient_id", "status", "class_code", "class_display", "type_code",
             "type_display", "period_start", "period_end") + _TAIL)
MEDICATION_REQUESTS = T.StructType(
    _strings("medication_request_id", "patient_id", "status", "intent", "rxnorm_code",
             "medication_display", "authored_on", "dosage_text") + _TAIL)

RAW = {
    "patients": PATIENTS,
    "conditions": CONDITIONS,
    "observations": OBSERVATIONS,
    "encounters": ENCOUNTERS,
    "medication_requests": MEDICATION_REQUESTS,
}

CHRONIC_CODES = T.StructType(_strings("icd10_code", "condition_name", "condition_category"))

FHIR_BUNDLES = T.StructType([
    T.StructField("bundle_id", S), T.StructField("patient_id", S), T.StructField("source", S),
    T.StructField("received_at", T.TimestampNTZType()), T.StructField("bundle", S),
])

REQUESTED_PATIENTS = T.StructType([T.StructField("patient_id", S)])

PRODUCT_EVENTS = T.StructType([
    T.StructField("event", S), T.StructField("distinct_id", S), T.StructField("properties", S),
    T.StructField("sent_at", T.TimestampNTZType()),
])

GAP_LABELS = T.StructType([
    T.StructField("patient_id", S), T.StructField("condition_type", S),
    T.StructField("gap_closed_30d", T.IntegerType()),
    T.StructField("n_unique_providers_12mo", T.LongType()),
    T.StructField("labelled_at", T.TimestampNTZType()),
])

GAP_SCORES = T.StructType([
    T.StructField("patient_id", S), T.StructField("condition_type", S),
    T.StructField("gap_risk_score", T.DoubleType()), T.StructField("high_risk_flag", B),
    T.StructField("scored_at", T.TimestampNTZType()),
])

SCORE_BATCHES = T.StructType([
    T.StructField("patient_id", S), T.StructField("condition_type", S),
    T.StructField("gap_risk_score", T.DoubleType()),
    T.StructField("high_risk_flag", T.IntegerType()),
    T.StructField("scored_at", T.TimestampNTZType()), T.StructField("run_date", T.DateType()),
])

GAP_STATUS_LOG = T.StructType([
    *_strings("patient_id", "condition_type", "gap_status"),
    T.StructField("run_date", T.DateType()), T.StructField("logged_at", T.TimestampNTZType()),
])

CARE_TEAM = T.StructType([
    *_strings("patient_id", "provider_id"),
    T.StructField("assigned_on", T.DateType()), T.StructField("ended_on", T.DateType()),
])

# A prediction file as written by the scoring job: the flag is 0/1 in the file.
# A labelled feature table exported for training: the training-set columns.
TRAINING_FEATURES = T.StructType([
    T.StructField("patient_id", S), T.StructField("condition_type", S),
    *[T.StructField(c, T.LongType()) for c in (
        "age", "n_chronic_conditions", "n_ed_visits_12mo", "n_ip_visits_12mo",
        "days_since_last_encounter", "days_since_gap_obs", "n_active_medications",
        "n_unique_providers_12mo")],
    T.StructField("gender", S), T.StructField("urban_rural_classification", S),
    T.StructField("gap_closed_30d", T.IntegerType()),
])

PREDICTIONS_FILE = T.StructType([
    T.StructField("patient_id", S), T.StructField("condition_type", S),
    T.StructField("gap_risk_score", T.DoubleType()),
    T.StructField("high_risk_flag", T.IntegerType()),
    T.StructField("scored_at", T.TimestampNTZType()),
])

TABLES = {
    **RAW,
    "chronic_codes": CHRONIC_CODES,
    "fhir_bundles": FHIR_BUNDLES,
    "requested_patients": REQUESTED_PATIENTS,
    "product_events": PRODUCT_EVENTS,
    "gap_labels": GAP_LABELS,
    "gap_scores": GAP_SCORES,
    "score_batches": SCORE_BATCHES,
    "gap_status_log": GAP_STATUS_LOG,
    "care_team": CARE_TEAM,
}
