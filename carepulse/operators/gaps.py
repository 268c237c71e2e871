"""Care gaps: is each eligible patient's recommended test overdue, and how badly?

All measures are computed in one pass: the observations are scanned once and
joined to a broadcast code-to-measure table, and each spine row is expanded
to its eligible measures before one join with the recency table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse import rules
from carepulse.functions import days_between, surrogate_key, timestamp_literal


def measure_codes(spark: SparkSession, measures=rules.MEASURES) -> DataFrame:
    """Small table of (loinc_code, condition_type) for the measures' qualifying codes."""
    rows = [(code, m.condition_type) for m in measures for code in m.loinc_codes]
    return spark.createDataFrame(rows, "loinc_code string, condition_type string")


def observation_recency(observations: DataFrame, as_of: dt.date,
                        measures=rules.MEASURES) -> DataFrame:
    """Latest final qualifying observation per (patient, measure) and days since it.

    Only status exactly ``final`` counts; amended and corrected results do
    not close a gap.
    """
    spark = observations.sparkSession
    codes = F.broadcast(measure_codes(spark, measures))
    final = observations.where(F.col("status") == "final").select(
        "patient_id", "loinc_code", "effective_datetime")
    return (final.join(codes, "loinc_code")
            .groupBy("patient_id", "condition_type")
            .agg(F.max("effective_datetime").alias("last_relevant_obs_date"))
            .select("patient_id", "condition_type", "last_relevant_obs_date",
                    days_between(F.col("last_relevant_obs_date"), as_of).alias(
                        "days_since_gap_obs")))


def observation_value_trend(observations: DataFrame, measures=rules.MEASURES) -> DataFrame:
    """Latest two final numeric results per patient and measure code, and their change.

    A reading is a distinct (observation id, time, value) of a final staged
    observation with a numeric value, so an exact re-ingested copy is not a
    second reading. Readings are ordered by time, then observation id, then
    value, latest first. Systolic and diastolic pressure have their own
    codes, so each code is followed on its own. ``previous_*`` and
    ``value_change`` are NULL when there is one reading.

    The ``rank <= 2`` filter over ``row_number`` lets Spark keep two rows
    per key in each task before the shuffle, so a patient with a large share
    of all results ships at most two rows per task.
    """
    spark = observations.sparkSession
    codes = F.broadcast(measure_codes(spark, measures))
    # The broadcast join to the measure codes comes first, so only measure results are
    # shuffled to drop the copies.
    readings = (observations.where((F.col("status") == "final")
                                   & F.col("value_quantity").isNotNull())
                .join(codes, "loinc_code")
                .select("patient_id", "condition_type", "loinc_code", "observation_id",
                        "effective_datetime", "value_quantity")
                .distinct())
    latest_first = Window.partitionBy("patient_id", "loinc_code").orderBy(
        F.col("effective_datetime").desc(), F.col("observation_id").desc(),
        F.col("value_quantity").desc())
    top = readings.select("*", F.row_number().over(latest_first).alias("rank")).where(
        F.col("rank") <= 2)

    def nth(column: str, n: int) -> Column:
        return F.max(F.when(F.col("rank") == n, F.col(column)))

    out = top.groupBy("patient_id", "condition_type", "loinc_code").agg(
        nth("value_quantity", 1).alias("last_value"),
        nth("effective_datetime", 1).alias("last_at"),
        nth("value_quantity", 2).alias("previous_value"),
        nth("effective_datetime", 2).alias("previous_at"))
    return out.select("patient_id", "condition_type", "loinc_code", "last_value", "last_at",
                      "previous_value", "previous_at",
                      (F.col("last_value") - F.col("previous_value")).alias("value_change"))


def risk_tier(days: Column) -> Column:
    """critical from 730 days, high from 365, medium from 180, else low."""
    expr = None
    for tier, floor in rules.RISK_TIERS:
        expr = F.when(days >= floor, tier) if expr is None else expr.when(days >= floor, tier)
    return expr.otherwise(rules.RISK_TIER_DEFAULT)


def overdue_days(gap_days: int, measure_gap_days: Mapping[str, int],
                 measures=rules.MEASURES) -> Column:
    """Days from which the row's measure is overdue: its own number if it has one."""
    unknown = set(measure_gap_days) - {m.condition_type for m in measures}
    if unknown:
        raise ValueError(f"no such measure: {', '.join(sorted(unknown))}")
    days = F.lit(gap_days)
    for condition_type, own in measure_gap_days.items():
        days = F.when(F.col("condition_type") == condition_type, own).otherwise(days)
    return days


def gap_status(days_since: Column, gap_days: int | Column) -> tuple[Column, Column]:
    """(days, gap_flag): never measured is 9999 days; overdue from ``gap_days``."""
    days = F.coalesce(days_since, F.lit(rules.NEVER_DAYS).cast("bigint"))
    return days, days >= gap_days


def _eligible_measures(measures) -> Column:
    """Array of structs of the measures a spine row is eligible for."""
    items = []
    for m in measures:
        eligible = None
        for flag in m.eligibility:
            eligible = F.col(flag) if eligible is None else (eligible | F.col(flag))
        items.append(F.when(eligible, F.struct(
            F.lit(m.condition_type).alias("condition_type"),
            F.lit(m.description).alias("gap_description"),
            F.lit(m.loinc_codes[0]).alias("gap_loinc_code"))))
    return F.filter(F.array(*items), lambda x: x.isNotNull())


CARE_GAP_COLUMNS = (
    "care_gap_id", "patient_id", "condition_type", "gap_description", "gap_loinc_code",
    "gap_flag", "age_years", "gender", "state", "urban_rural_classification",
    "n_chronic_conditions", "n_ed_visits_12mo", "n_ip_visits_12mo", "n_active_medications",
    "days_since_last_encounter", "last_relevant_obs_date", "days_since_gap_obs", "risk_tier",
    "_updated_at",
)


def care_gaps(spine: DataFrame, recency: DataFrame, run_ts: dt.datetime, gap_days: int = 365,
              measures=rules.MEASURES, measure_gap_days: Mapping[str, int] | None = None
              ) -> DataFrame:
    """One row per spine patient and eligible measure, closed gaps included.

    ``measure_gap_days`` gives single measures, by condition type, a number
    of days other than ``gap_days``.
    """
    expanded = (spine.select("*", F.explode(_eligible_measures(measures)).alias("m"))
                .select("*", "m.*").drop("m"))
    joined = expanded.join(recency, ["patient_id", "condition_type"], "left")
    days, flag = gap_status(F.col("days_since_gap_obs"),
                            overdue_days(gap_days, measure_gap_days or {}, measures))
    return joined.select(
        surrogate_key(F.col("patient_id"), F.col("condition_type")).alias("care_gap_id"),
        "patient_id", "condition_type", "gap_description", "gap_loinc_code",
        flag.alias("gap_flag"),
        "age_years", "gender", "state", "urban_rural_classification", "n_chronic_conditions",
        "n_ed_visits_12mo", "n_ip_visits_12mo", "n_active_medications",
        "days_since_last_encounter", "last_relevant_obs_date",
        days.alias("days_since_gap_obs"),
        risk_tier(days).alias("risk_tier"),
        timestamp_literal(run_ts).alias("_updated_at"),
    )


def hba1c_gaps(patients: DataFrame, conditions: DataFrame, observations: DataFrame,
               as_of: dt.date, gap_days: int = 365) -> DataFrame:
    """Diabetic staged patients with their last HbA1c, days since it, flag and tier."""
    diabetes = next(m for m in rules.MEASURES if m.condition_type == "diabetes")
    diabetic = (conditions.where(F.col("condition_category").isin("diabetes_t2", "diabetes_t1"))
                .select("patient_id").distinct())
    recency = (observations.where((F.col("status") == "final")
                                  & F.col("loinc_code").isin(*diabetes.loinc_codes))
               .groupBy("patient_id").agg(F.max("effective_datetime").alias("last_hba1c_at")))
    rows = (patients.select("patient_id").join(diabetic, "patient_id", "left_semi")
            .join(recency, "patient_id", "left"))
    days, flag = gap_status(days_between(F.col("last_hba1c_at"), as_of), gap_days)
    return rows.select("patient_id", "last_hba1c_at", days.alias("days_since_gap_obs"),
                       flag.alias("gap_flag"), risk_tier(days).alias("risk_tier"))
