"""Clinical rules as data: measure code sets, drug lists, categories and value lists.

The values below must stay exactly as written; they define which results close
a care gap and how codes and drugs are classified.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Measure:
    condition_type: str
    loinc_codes: tuple[str, ...]  # the first code is reported as gap_loinc_code
    description: str
    eligibility: tuple[str, ...]  # spine flags, any of which makes a patient eligible


# Care-gap measures: eligibility flags, qualifying LOINC codes and descriptions.
MEASURES: tuple[Measure, ...] = (
    Measure("diabetes", ("4548-4", "17856-6"),
            "HbA1c not measured in past 12 months",
            ("has_diabetes_t2", "has_diabetes_t1")),
    Measure("hypertension", ("55284-4", "8480-6", "8462-4"),
            "Blood pressure not recorded in past 12 months",
            ("has_hypertension",)),
    Measure("depression_screening", ("44249-1", "89204-2"),
            "PHQ-9 depression screening not completed in 12 months",
            ("has_mental_health_dx",)),
)

CONDITION_TYPES = tuple(m.condition_type for m in MEASURES)

# Risk tiers by days since the last qualifying result, first match wins.
RISK_TIERS = (("critical", 730), ("high", 365), ("medium", 180))
RISK_TIER_DEFAULT = "low"

# Days reported when a measure was never taken.
NEVER_DAYS = 9999

# Condition category by ICD-10 prefix, first match wins, case-sensitive.
CONDITION_CATEGORIES = (
    ("E11", "diabetes_t2"),
    ("E10", "diabetes_t1"),
    ("I10", "hypertension"),
    ("F3", "mental_health"),
    ("J4", "asthma_copd"),
    ("N18", "ckd"),
)
CONDITION_CATEGORY_DEFAULT = "other"

# Condition statuses kept by staging.
KEPT_CLINICAL_STATUSES = ("active", "recurrence", "relapse", "inactive", "remission", "resolved")
DROPPED_VERIFICATION_STATUSES = ("entered-in-error", "refuted")

# Observation statuses dropped by staging.
DROPPED_OBSERVATION_STATUSES = ("entered-in-error", "cancelled")

# Observation categories: code sets first, then a code prefix, then units.
OBSERVATION_CODE_CATEGORIES = (
    ("hba1c", ("4548-4", "17856-6")),
    ("blood_pressure", ("55284-4", "8480-6", "8462-4")),
    ("depression_screening", ("44249-1", "89204-2")),
)
OBSERVATION_PREFIX_CATEGORIES = (("718-", "sdoh_screening"),)
OBSERVATION_UNIT_CATEGORIES = (
    ("lab_result", ("mg/dL", "mmol/L", "g/dL")),
    ("vital_sign", ("mm[Hg]", "bpm", "kg", "cm")),
)
OBSERVATION_CATEGORY_DEFAULT = "other"

# Medication orders kept by staging.
KEPT_MEDICATION_INTENTS = ("order", "original-order", "reflex-order", "filler-order")
KEPT_MEDICATION_STATUSES = ("active", "completed", "stopped", "on-hold")

# Drug classes by substring of the lower-cased display, in match order.
MEDICATION_CLASSES = (
    ("antidiabetic", ("metformin", "insulin", "glipizide", "glimepiride", "sitagliptin")),
    ("antihypertensive", ("lisinopril", "amlodipine", "losartan", "metoprolol", "atenolol",
                          "hydrochlorothiazide")),
    ("statin", ("atorvastatin", "rosuvastatin", "simvastatin")),
    ("antidepressant", ("sertraline", "fluoxetine", "escitalopram", "bupropion", "venlafaxine")),
    ("anticoagulant", ("warfarin", "apixaban", "rivaroxaban")),
    ("opioid", ("oxycodone", "hydrocodone", "morphine", "tramadol", "fentanyl")),
)
MEDICATION_CLASS_DEFAULT = "other"

# Potentially inappropriate medications for older adults (substring match).
BEERS_TERMS = ("benzodiazepine", "diazepam", "alprazolam", "lorazepam", "diphenhydramine",
               "zolpidem", "amitriptyline")

# Emergency visits whose type mentions these terms are not preventable.
NON_PREVENTABLE_ED_TERMS = ("trauma", "cardiac arrest")

# Encounter classes.
CLASS_ED, CLASS_INPATIENT, CLASS_AMBULATORY, CLASS_VIRTUAL = "EMER", "IMP", "AMB", "VR"

# Urban/rural area by the first character of the ZIP code.
URBAN_ZIP_DIGITS = ("0", "1", "2", "3", "6", "7", "8", "9")
SUBURBAN_ZIP_DIGITS = ("4", "5")

# Utilization tiers, from the highest threshold down.
UTILIZATION_TIERS = ("super_utilizer", "high_utilizer", "moderate_utilizer", "low_utilizer",
                     "no_ed_visits")

# Age bands of the gap report; the labels use an en dash.
AGE_BANDS = (("<35", None, 34), ("35–49", 35, 49), ("50–64", 50, 64),
             ("65–74", 65, 74))
AGE_BAND_DEFAULT = "75+"

# FHIR resource types kept from a bundle, with their raw table names.
RESOURCE_TABLES = (
    ("Patient", "patients"),
    ("Condition", "conditions"),
    ("Observation", "observations"),
    ("Encounter", "encounters"),
    ("MedicationRequest", "medication_requests"),
)
RESOURCE_TYPES = tuple(t for t, _ in RESOURCE_TABLES)

# Product analytics events and their required properties, in declared order.
EVENT_SCHEMAS = {
    "patient_record_retrieved": ("patient_id", "customer_id", "source_hie_count",
                                 "resource_types", "total_resource_count", "latency_ms",
                                 "has_new_records"),
    "care_gap_flagged": ("patient_id", "customer_id", "condition_type", "days_since_obs",
                         "gap_type", "risk_tier", "ml_risk_score"),
    "fhir_query_executed": ("customer_id", "query_type", "resource_type", "record_count",
                            "duration_ms", "cache_hit"),
    "document_consolidated": ("patient_id", "customer_id", "source_count", "dedup_removed",
                              "final_count", "dedup_rate"),
    "dashboard_viewed": ("customer_id", "dashboard_type", "patient_count", "filter_applied"),
    "warehouse_export_triggered": ("customer_id", "export_type", "record_count", "destination",
                                   "duration_ms"),
}
EVENT_SCHEMA_VERSION = "1.0"

# Gender values accepted by the data checks.
GENDERS = ("male", "female", "other", "unknown")
