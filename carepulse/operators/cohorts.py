"""Cohort members and the population-health mart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions import round_ratio, surrogate_key, timestamp_literal

COHORT_MEMBER_COLUMNS = (
    "patient_id", "condition_type", "state", "urban_rural_classification", "age_years", "gender",
    "n_chronic_conditions", "n_active_medications", "gap_flag", "days_since_gap_obs", "risk_tier",
    "ed_visits_12mo", "ip_admissions_12mo", "preventable_ed_visits_12mo", "is_ed_high_utilizer",
)


def cohort_members(spine: DataFrame, gaps: DataFrame, utilization: DataFrame) -> DataFrame:
    """One row per care gap of a spine patient, with demographics and ED use."""
    s = spine.select("patient_id", "state", "urban_rural_classification", "age_years", "gender",
                     "n_chronic_conditions", "n_active_medications")
    g = gaps.select("patient_id", "condition_type", "gap_flag", "days_since_gap_obs",
                    "risk_tier")
    u = utilization.select("patient_id", "ed_visits_12mo", "ip_admissions_12mo",
                           "preventable_ed_visits_12mo", "is_ed_high_utilizer")
    return (s.join(g, "patient_id").join(u, "patient_id", "left")
            .select(*COHORT_MEMBER_COLUMNS))


POPULATION_HEALTH_COLUMNS = (
    "cohort_id", "state", "condition_type", "urban_rural_classification", "patient_count",
    "patient_count_65_plus", "patients_with_open_gap", "gap_rate", "critical_gap_count",
    "high_gap_count", "avg_days_since_obs_gap_patients", "total_ed_visits",
    "avg_ed_visits_per_patient", "total_ip_admissions", "total_preventable_ed",
    "preventable_ed_rate", "high_utilizer_count", "avg_chronic_conditions",
    "avg_active_medications", "_updated_at",
)

GROUPING_SETS = (
    ("state", "condition_type", "urban_rural_classification"),
    ("condition_type", "urban_rural_classification"),
    ("state", "condition_type"),
    ("condition_type",),
)


def population_health(members: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Fifteen KPIs per cohort over four grouping sets; every set includes the condition.

    A rolled-up key reads ``ALL`` and a real NULL reads ``UNKNOWN``, so
    cohorts never collide. Members are unique per (patient, condition) and
    every set includes the condition, so plain and conditional counts are
    distinct-patient counts, which keeps the aggregate free of distinct
    expansion. Rates are rounded half away from zero on the exact ratio.
    """
    keys = ("state", "condition_type", "urban_rural_classification")
    agg = members.groupingSets([list(s) for s in GROUPING_SETS], *keys).agg(
        *[F.grouping(k).alias(f"_g_{k}") for k in keys],
        F.count("patient_id").alias("patient_count"),
        F.count_if(F.col("age_years") >= 65).alias("patient_count_65_plus"),
        F.count_if(F.col("gap_flag")).alias("patients_with_open_gap"),
        F.count_if(F.col("risk_tier") == "critical").alias("critical_gap_count"),
        F.count_if(F.col("risk_tier") == "high").alias("high_gap_count"),
        F.avg(F.when(F.col("gap_flag"), F.col("days_since_gap_obs"))).alias(
            "avg_days_since_obs_gap_patients"),
        F.sum("ed_visits_12mo").alias("total_ed_visits"),
        F.avg("ed_visits_12mo").alias("avg_ed_visits_per_patient"),
        F.sum("ip_admissions_12mo").alias("total_ip_admissions"),
        F.sum("preventable_ed_visits_12mo").alias("total_preventable_ed"),
        F.count_if(F.col("is_ed_high_utilizer")).alias("high_utilizer_count"),
        F.avg("n_chronic_conditions").alias("avg_chronic_conditions"),
        F.avg("n_active_medications").alias("avg_active_medications"),
    )
    labelled = agg.select(
        *[F.when(F.col(f"_g_{k}") == 1, F.lit("ALL"))
          .otherwise(F.coalesce(F.col(k), F.lit("UNKNOWN"))).alias(k) for k in keys],
        *[c for c in agg.columns if c not in keys and not c.startswith("_g_")])
    return labelled.select(
        surrogate_key(*[F.col(k) for k in keys]).alias("cohort_id"),
        *keys,
        "patient_count", "patient_count_65_plus", "patients_with_open_gap",
        round_ratio(F.col("patients_with_open_gap"), F.col("patient_count"), 4).alias("gap_rate"),
        "critical_gap_count", "high_gap_count", "avg_days_since_obs_gap_patients",
        "total_ed_visits", "avg_ed_visits_per_patient", "total_ip_admissions",
        "total_preventable_ed",
        round_ratio(F.col("total_preventable_ed"), F.col("total_ed_visits"), 4).alias(
            "preventable_ed_rate"),
        "high_utilizer_count", "avg_chronic_conditions", "avg_active_medications",
        timestamp_literal(run_ts).alias("_updated_at"),
    )
