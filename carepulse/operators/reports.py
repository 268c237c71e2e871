"""Ad hoc care-gap reports by cohort, utilization tier and age band."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse import rules
from carepulse.functions import round_ratio


def gaps_with_utilization(gaps: DataFrame, utilization: DataFrame) -> DataFrame:
    """Each care-gap row with its patient's ED use and utilization tier."""
    g = gaps.select("patient_id", "condition_type", "gap_flag", "days_since_gap_obs",
                    "risk_tier", "age_years", "gender", "urban_rural_classification",
                    "n_chronic_conditions")
    u = utilization.select("patient_id", "ed_visits_12mo", "preventable_ed_visits_12mo",
                           "utilization_tier", "is_ed_high_utilizer")
    return g.join(u, "patient_id", "left")


def _mean(value: Column, places: int, where: Column | None = None) -> Column:
    """Mean of integer values rounded half away from zero on the exact value."""
    v = value if where is None else F.when(where, value)
    return round_ratio(F.sum(v), F.count(v), places)


def _gap_rate_pct(flag: Column) -> Column:
    return round_ratio(F.count_if(flag) * 100, F.count(F.lit(1)), 1)


def gaps_by_cohort(rows: DataFrame) -> DataFrame:
    """Gap rate, overdue days and ED use by condition and area, highest gap rate first."""
    gap = F.col("gap_flag")
    out = rows.groupBy("condition_type", "urban_rural_classification").agg(
        F.count(F.lit(1)).alias("total_patients"),
        F.count_if(gap).alias("patients_with_gap"),
        _gap_rate_pct(gap).alias("gap_rate_pct"),
        _mean(F.col("days_since_gap_obs"), 0, gap).alias("avg_days_overdue"),
        F.count_if(F.col("risk_tier") == "critical").alias("critical_gaps"),
        _mean(F.col("ed_visits_12mo"), 2).alias("avg_ed_visits"),
        _mean(F.col("ed_visits_12mo"), 2, gap).alias("avg_ed_visits_gap_patients"),
        _mean(F.col("ed_visits_12mo"), 2, ~gap).alias("avg_ed_visits_no_gap"),
    )
    return out.orderBy(F.col("gap_rate_pct").desc(), "condition_type",
                       "urban_rural_classification")


def gaps_by_utilization_tier(rows: DataFrame) -> DataFrame:
    """Gap rate and days since the last result by condition and non-NULL ED tier."""
    out = (rows.where(F.col("utilization_tier").isNotNull())
           .groupBy("condition_type", "utilization_tier").agg(
               F.count(F.lit(1)).alias("patient_count"),
               _gap_rate_pct(F.col("gap_flag")).alias("gap_rate_pct"),
               _mean(F.col("days_since_gap_obs"), 0).alias("avg_days_since_obs")))
    return out.orderBy("condition_type", F.col("gap_rate_pct").desc(), "utilization_tier")


def age_band(age: Column) -> Column:
    """Report age band; NULL ages fall in the last band."""
    expr = None
    for label, low, high in rules.AGE_BANDS:
        test = age <= high if low is None else age.between(low, high)
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    return expr.otherwise(rules.AGE_BAND_DEFAULT)


def gaps_by_age_band(rows: DataFrame) -> DataFrame:
    """Gap rate and mean chronic-condition count by condition and age band."""
    out = rows.groupBy("condition_type", age_band(F.col("age_years")).alias("age_band")).agg(
        F.count(F.lit(1)).alias("patient_count"),
        _gap_rate_pct(F.col("gap_flag")).alias("gap_rate_pct"),
        _mean(F.col("n_chronic_conditions"), 1).alias("avg_comorbidities"))
    return out.orderBy("condition_type", F.col("gap_rate_pct").desc(), "age_band")


REPORT_COLUMNS = ("analysis_type", "condition_type", "segment", "patient_count",
                  "patients_with_gap", "gap_rate_pct", "avg_days_overdue", "critical_gaps",
                  "avg_ed_visits", "avg_ed_visits_gap_patients", "avg_ed_visits_no_gap",
                  "avg_days_since_obs")


def care_gap_report(by_cohort: DataFrame, by_tier: DataFrame) -> DataFrame:
    """Cohort and tier summaries stacked by column name; cohort rows first, each in order."""
    cohort = by_cohort.select(
        F.lit("by_cohort").alias("analysis_type"), "condition_type",
        F.col("urban_rural_classification").alias("segment"),
        F.col("total_patients").alias("patient_count"), "patients_with_gap", "gap_rate_pct",
        "avg_days_overdue", "critical_gaps", "avg_ed_visits", "avg_ed_visits_gap_patients",
        "avg_ed_visits_no_gap",
        F.lit(0).alias("_part"), F.col("gap_rate_pct").alias("_rate"))
    tier = by_tier.select(
        F.lit("by_utilization_tier").alias("analysis_type"), "condition_type",
        F.col("utilization_tier").alias("segment"), "patient_count", "gap_rate_pct",
        "avg_days_since_obs",
        F.lit(1).alias("_part"), F.col("gap_rate_pct").alias("_rate"))
    stacked = cohort.unionByName(tier, allowMissingColumns=True)
    # Cohort rows: highest rate first; tier rows: by condition, then highest rate.
    return (stacked.orderBy(
        "_part",
        F.when(F.col("_part") == 1, F.col("condition_type")),
        F.col("_rate").desc(), "condition_type", "segment")
        .select(*REPORT_COLUMNS))
