"""Per-patient summaries of conditions, encounters and medications.

Distinct counts are computed in two aggregates: first one row per
(patient, resource id) with boolean flags, then ``count_if`` per patient.
This is the plan Spark would build for one distinct count, and it avoids the
row multiplication of several distinct counts in one aggregate. Both stages
combine map-side, so a patient with a very large share of rows costs no
single oversized task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse import rules
from carepulse.functions import days_between, months_before

CONDITION_FLAGS = (
    ("has_diabetes_t2", "diabetes_t2"),
    ("has_diabetes_t1", "diabetes_t1"),
    ("has_hypertension", "hypertension"),
    ("has_mental_health_dx", "mental_health"),
    ("has_ckd", "ckd"),
)


def condition_summary(conditions: DataFrame) -> DataFrame:
    """Distinct total, chronic and active conditions, and disease flags, per patient.

    Flags count every staged row, resolved and inactive conditions included.
    """
    per_condition = conditions.groupBy("patient_id", "condition_id").agg(
        F.bool_or(F.coalesce(F.col("is_chronic_condition"), F.lit(False))).alias("chronic"),
        F.bool_or(F.col("clinical_status") == "active").alias("active"),
        *[F.bool_or(F.col("condition_category") == cat).alias(flag)
          for flag, cat in CONDITION_FLAGS],
    )
    return per_condition.groupBy("patient_id").agg(
        F.count("condition_id").alias("n_conditions_total"),
        F.count_if(F.col("chronic")).alias("n_chronic_conditions"),
        F.count_if(F.coalesce(F.col("active"), F.lit(False))).alias("n_active_conditions"),
        *[F.coalesce(F.bool_or(flag), F.lit(False)).alias(flag) for flag, _ in CONDITION_FLAGS],
    )


def encounter_summary(encounters: DataFrame, as_of: dt.date, lookback_months: int = 12
                      ) -> DataFrame:
    """Encounter counts ever and in the window by class, latest start and days since it.

    The window starts at midnight of ``as_of`` minus the lookback and has no
    upper bound, so future-dated encounters count.
    """
    in_window = F.col("period_start") >= months_before(as_of, lookback_months).cast(
        "timestamp_ntz")
    per_encounter = encounters.groupBy("patient_id", "encounter_id").agg(
        F.bool_or(in_window).alias("w"),
        F.bool_or(in_window & (F.col("class_code") == rules.CLASS_ED)).alias("ed"),
        F.bool_or(in_window & (F.col("class_code") == rules.CLASS_INPATIENT)).alias("ip"),
        F.bool_or(in_window & (F.col("class_code") == rules.CLASS_AMBULATORY)).alias("amb"),
        F.max("period_start").alias("last_start"),
    )
    counts = per_encounter.groupBy("patient_id").agg(
        F.count("encounter_id").alias("n_encounters_total"),
        F.count_if(F.coalesce("w", F.lit(False))).alias("n_encounters_12mo"),
        F.count_if(F.coalesce("ed", F.lit(False))).alias("n_ed_visits_12mo"),
        F.count_if(F.coalesce("ip", F.lit(False))).alias("n_ip_visits_12mo"),
        F.count_if(F.coalesce("amb", F.lit(False))).alias("n_ambulatory_visits_12mo"),
        F.max("last_start").alias("last_encounter_date"),
    )
    types = (encounters.where(F.col("type_code").isNotNull())
             .select("patient_id", "type_code").distinct()
             .groupBy("patient_id").agg(F.count(F.lit(1)).alias("n_unique_encounter_types")))
    return (counts.join(types, "patient_id", "left")
            .select(
                "patient_id", "n_encounters_total", "n_encounters_12mo", "n_ed_visits_12mo",
                "n_ip_visits_12mo", "n_ambulatory_visits_12mo", "last_encounter_date",
                days_between(F.col("last_encounter_date"), as_of).alias(
                    "days_since_last_encounter"),
                F.coalesce("n_unique_encounter_types", F.lit(0)).cast("bigint").alias(
                    "n_unique_encounter_types"),
            ))


def medication_summary(medications: DataFrame) -> DataFrame:
    """Distinct total and active medication orders per patient, with no time window."""
    per_order = medications.groupBy("patient_id", "medication_request_id").agg(
        F.bool_or(F.col("status") == "active").alias("active"))
    return per_order.groupBy("patient_id").agg(
        F.count("medication_request_id").alias("n_medications_total"),
        F.count_if(F.coalesce("active", F.lit(False))).alias("n_active_medications"),
    )
