"""Flatteners: one kept FHIR resource type to rows of its raw table.

Each flattener reads the resource JSON once with a narrow declared schema
and picks fields with Spark's array and struct functions. Empty lists give
NULL fields, never an error. Values are copied as text without trimming or
case change; cleaning is the job of staging.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions import iso_text, strip_patient_prefix

CODING = "struct<system: string, code: string, display: string>"
CONCEPT = f"struct<coding: array<{CODING}>, text: string>"
REF = "struct<reference: string>"

SCHEMAS = {
    "Patient": ("struct<id: string, name: array<struct<family: string, given: array<string>>>, "
                "birthDate: string, gender: string, "
                "address: array<struct<postalCode: string, city: string, state: string>>, "
                "active: boolean>"),
    "Condition": (f"struct<id: string, subject: {REF}, code: {CONCEPT}, "
                  f"clinicalStatus: {CONCEPT}, verificationStatus: {CONCEPT}, "
                  "onsetDateTime: string, onsetPeriod: struct<start: string>, "
                  "recordedDate: string>"),
    "Observation": (f"struct<id: string, subject: {REF}, status: string, code: {CONCEPT}, "
                    "effectiveDateTime: string, "
                    "valueQuantity: struct<value: string, unit: string>, "
                    f"valueCodeableConcept: {CONCEPT}, interpretation: array<{CONCEPT}>>"),
    "Encounter": (f"struct<id: string, subject: {REF}, status: string, class: {CODING}, "
                  f"type: array<{CONCEPT}>, period: struct<start: string, end: string>>"),
    "MedicationRequest": (f"struct<id: string, subject: {REF}, status: string, intent: string, "
                          f"medicationCodeableConcept: {CONCEPT}, authoredOn: string, "
                          "dosageInstruction: array<struct<text: string>>>"),
}


def _first_coding(concept: Column) -> Column:
    return F.get(concept.getField("coding"), 0)


def _patient_of(r: Column) -> Column:
    return strip_patient_prefix(r.getField("subject").getField("reference"))


def _stamp(run_ts: dt.datetime) -> list[Column]:
    return [F.lit(iso_text(run_ts)).alias("_ingested_at"), F.col("resource").alias("_raw")]


def _parsed(resources: DataFrame, resource_type: str) -> DataFrame:
    rows = resources.where(F.col("resource_type") == resource_type)
    return rows.select("resource", F.from_json("resource", SCHEMAS[resource_type]).alias("r"))


def flatten_patients(resources: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Patient rows: first name and address; given names joined by a space, '' if none.

    ``active`` is true when the key is absent and NULL when it is JSON null.
    """
    p = _parsed(resources, "Patient")
    r = F.col("r")
    name = F.get(r.getField("name"), 0)
    address = F.get(r.getField("address"), 0)
    has_active = F.array_contains(F.json_object_keys("resource"), "active")
    return p.select(
        r.getField("id").alias("patient_id"),
        name.getField("family").alias("family_name"),
        F.coalesce(F.array_join(name.getField("given"), " "), F.lit("")).alias("given_name"),
        r.getField("birthDate").alias("birth_date"),
        r.getField("gender").alias("gender"),
        address.getField("postalCode").alias("postal_code"),
        address.getField("city").alias("city"),
        address.getField("state").alias("state"),
        F.when(has_active, r.getField("active")).otherwise(F.lit(True)).alias("active"),
        *_stamp(run_ts),
    )


def flatten_conditions(resources: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Condition rows: first codings; onset from onsetDateTime, else onsetPeriod.start."""
    c = _parsed(resources, "Condition")
    r = F.col("r")
    code = _first_coding(r.getField("code"))
    return c.select(
        r.getField("id").alias("condition_id"),
        _patient_of(r).alias("patient_id"),
        _first_coding(r.getField("clinicalStatus")).getField("code").alias("clinical_status"),
        _first_coding(r.getField("verificationStatus")).getField("code").alias(
            "verification_status"),
        code.getField("system").alias("code_system"),
        code.getField("code").alias("code"),
        code.getField("display").alias("display"),
        F.coalesce(F.nullif(r.getField("onsetDateTime"), F.lit("")),
                   r.getField("onsetPeriod").getField("start")).alias("onset_datetime"),
        r.getField("recordedDate").alias("recorded_date"),
        *_stamp(run_ts),
    )


def flatten_observations(resources: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Observation rows: the LOINC code only when the first coding's system says loinc."""
    o = _parsed(resources, "Observation")
    r = F.col("r")
    first = _first_coding(r.getField("code"))
    value = _first_coding(r.getField("valueCodeableConcept"))
    interpretation = _first_coding(F.get(r.getField("interpretation"), 0))
    return o.select(
        r.getField("id").alias("observation_id"),
        _patient_of(r).alias("patient_id"),
        r.getField("status").alias("status"),
        F.when(first.getField("system").contains("loinc"), first.getField("code")).alias(
            "loinc_code"),
        first.getField("display").alias("display"),
        r.getField("effectiveDateTime").alias("effective_datetime"),
        r.getField("valueQuantity").getField("value").alias("value_quantity"),
        r.getField("valueQuantity").getField("unit").alias("value_unit"),
        value.getField("code").alias("value_code"),
        value.getField("display").alias("value_display"),
        interpretation.getField("code").alias("interpretation"),
        *_stamp(run_ts),
    )


def flatten_encounters(resources: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Encounter rows: class coding, first coding of the first type, period bounds."""
    e = _parsed(resources, "Encounter")
    r = F.col("r")
    type_coding = _first_coding(F.get(r.getField("type"), 0))
    return e.select(
        r.getField("id").alias("encounter_id"),
        _patient_of(r).alias("patient_id"),
        r.getField("status").alias("status"),
        r.getField("class").getField("code").alias("class_code"),
        r.getField("class").getField("display").alias("class_display"),
        type_coding.getField("code").alias("type_code"),
        type_coding.getField("display").alias("type_display"),
        r.getField("period").getField("start").alias("period_start"),
        r.getField("period").getField("end").alias("period_end"),
        *_stamp(run_ts),
    )


def flatten_medication_requests(resources: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Medication rows: the first RxNorm coding at any position; display falls back to text."""
    m = _parsed(resources, "MedicationRequest")
    r = F.col("r")
    concept = r.getField("medicationCodeableConcept")
    rxnorm = F.get(F.filter(concept.getField("coding"),
                            lambda c: F.lower(c.getField("system")).contains("rxnorm")), 0)
    return m.select(
        r.getField("id").alias("medication_request_id"),
        _patient_of(r).alias("patient_id"),
        r.getField("status").alias("status"),
        r.getField("intent").alias("intent"),
        rxnorm.getField("code").alias("rxnorm_code"),
        F.coalesce(F.nullif(rxnorm.getField("display"), F.lit("")),
                   concept.getField("text")).alias("medication_display"),
        r.getField("authoredOn").alias("authored_on"),
        F.get(r.getField("dosageInstruction"), 0).getField("text").alias("dosage_text"),
        *_stamp(run_ts),
    )


FLATTENERS = {
    "Patient": ("patients", flatten_patients),
    "Condition": ("conditions", flatten_conditions),
    "Observation": ("observations", flatten_observations),
    "Encounter": ("encounters", flatten_encounters),
    "MedicationRequest": ("medication_requests", flatten_medication_requests),
}
