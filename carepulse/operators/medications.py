"""Medication reports from staged orders: active orders by drug class, and
potentially inappropriate orders of older patients for medication review.

An order is active when any of its staged rows has status ``active``, as in
the medication summary. Both reports first reduce to one row per (patient,
order) with combinable aggregates, then count per patient, so a patient
with many orders or many re-ingested copies never lands whole in one task
before the map-side combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse import rules

CLASS_NAMES = tuple(c for c, _ in rules.MEDICATION_CLASSES) + (rules.MEDICATION_CLASS_DEFAULT,)


def medication_class_summary(medications: DataFrame) -> DataFrame:
    """Per patient: distinct active orders of each drug class, and in all.

    An order counts under a class when one of its active rows has that
    class; an order whose copies disagree on the display can count under
    more than one class, but once in ``n_active_orders``.
    """
    active = F.col("status") == "active"
    per_order = medications.groupBy("patient_id", "medication_request_id").agg(
        F.bool_or(active).alias("active"),
        *[F.bool_or(active & (F.col("medication_class") == c)).alias(c) for c in CLASS_NAMES])
    return per_order.groupBy("patient_id").agg(
        F.count_if(F.coalesce("active", F.lit(False))).alias("n_active_orders"),
        *[F.count_if(F.coalesce(c, F.lit(False))).alias(f"n_active_{c}") for c in CLASS_NAMES])


def beers_medications_elderly(patients: DataFrame, medications: DataFrame, min_age: int = 65
                              ) -> DataFrame:
    """Patients aged ``min_age`` or more with an active potentially inappropriate order.

    One row per such staged patient: the number of distinct orders with an
    active row flagged potentially inappropriate, and the latest authored
    date among those rows. The flag has no age test of its own; the age
    comes from the staged patient.
    """
    flagged = medications.where((F.col("status") == "active")
                                & F.coalesce(F.col("is_beers_criteria_med"), F.lit(False)))
    per_order = flagged.groupBy("patient_id", "medication_request_id").agg(
        F.max("authored_on").alias("authored_on"))
    per_patient = per_order.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n_beers_orders"),
        F.max("authored_on").alias("last_authored_on"))
    elderly = patients.where(F.col("age_years") >= min_age).select("patient_id", "age_years")
    return elderly.join(per_patient, "patient_id").select(
        "patient_id", "age_years", "n_beers_orders", "last_authored_on")
