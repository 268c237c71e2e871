"""Encounter utilization: 12-month counts, readmissions, population statistics, the mart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse import rules
from carepulse.functions import round_ratio, timestamp_literal


def inpatient_readmissions(encounters: DataFrame, days: int = 30) -> DataFrame:
    """Inpatient stays starting within ``days`` of the previous stay's discharge, per patient.

    Input: staged encounters already restricted to the window. The stays of
    a patient are ordered by start, then encounter id; a stay counts when the
    previous stay's end is non-NULL and at or after its start minus ``days``.

    The previous stay is found without a window over the whole patient: the
    stays are split by patient and start day, the previous stay is looked up
    inside the day, and each day is reduced to its stay count, its in-day
    readmissions, its first start and its last end. A window over a patient's
    days (one row per day) then gives the first stay of a day the last end
    of the patient's previous day with stays. The largest sort is one
    patient's single day, and the plan shuffles twice: by (patient, day) and
    by patient.
    """
    stays = encounters.where(F.col("class_code") == rules.CLASS_INPATIENT).select(
        "patient_id", "encounter_id", "period_start", "period_end", "_ingested_at",
        F.to_date("period_start").alias("day"))
    # Copies of one stay tie on (start, id); end and ingestion time make the order total.
    in_day = Window.partitionBy("patient_id", "day").orderBy(
        "period_start", "encounter_id", F.col("period_end").asc_nulls_last(),
        F.col("_ingested_at").asc_nulls_last())
    ranked = stays.select("patient_id", "day", "period_start", "period_end",
                          F.lag("period_end").over(in_day).alias("prev_end_in_day"),
                          F.row_number().over(in_day).alias("pos"))
    lookback = F.expr(f"INTERVAL {int(days)} DAYS")

    def follows(prev_end, start):
        return prev_end.isNotNull() & (prev_end >= start - lookback)

    # Reduced on the (patient, day) partitioning the window already has: no shuffle.
    per_day = ranked.groupBy("patient_id", "day").agg(
        F.count(F.lit(1)).alias("n_stays"),
        F.count_if((F.col("pos") > 1) & follows(F.col("prev_end_in_day"), F.col("period_start"))
                   ).alias("n_in_day"),
        F.min("period_start").alias("first_start"),
        F.max_by("period_end", "pos").alias("last_end"))
    by_day = Window.partitionBy("patient_id").orderBy("day")
    first_follows = follows(F.lag("last_end").over(by_day), F.col("first_start"))
    days_with_first = per_day.select(
        "patient_id", "n_stays", "n_in_day",
        F.coalesce(first_follows, F.lit(False)).cast("bigint").alias("n_first"))
    return days_with_first.groupBy("patient_id").agg(
        F.sum("n_stays").cast("bigint").alias("n_ip_stays"),
        F.sum(F.col("n_in_day") + F.col("n_first")).cast("bigint").alias("ip_30d_readmissions"))


UTILIZATION_COUNT_COLUMNS = (
    "patient_id", "total_encounters_12mo", "ed_visits_12mo", "ip_admissions_12mo",
    "ambulatory_visits_12mo", "telehealth_visits_12mo", "preventable_ed_visits_12mo",
    "after_hours_visits_12mo", "weekend_visits_12mo", "avg_ip_los_hours", "max_ip_los_hours",
    "ip_30d_readmissions", "last_ed_date", "last_ip_date", "last_encounter_date_12mo",
)


def utilization_counts(encounters: DataFrame, readmission_days: int = 30) -> DataFrame:
    """Per-patient encounter use in the window, from staged encounters.

    Distinct encounters give the visit counts; repeated rows do count in the
    stay-length statistics and the readmissions.
    """
    window = encounters.where(F.col("is_last_12mo"))
    cls = F.col("class_code")
    amb = cls == rules.CLASS_AMBULATORY
    per_encounter = window.groupBy("patient_id", "encounter_id").agg(
        F.bool_or(cls == rules.CLASS_ED).alias("ed"),
        F.bool_or(cls == rules.CLASS_INPATIENT).alias("ip"),
        F.bool_or(amb).alias("amb"),
        F.bool_or(cls == rules.CLASS_VIRTUAL).alias("vr"),
        F.bool_or(F.col("is_potentially_preventable_ed")).alias("prev"),
        F.bool_or(amb & F.col("is_after_hours")).alias("after"),
        F.bool_or(amb & F.col("is_weekend_encounter")).alias("weekend"),
        F.sum(F.when(cls == rules.CLASS_INPATIENT, F.col("encounter_length_hours"))).alias("los_sum"),
        F.count(F.when(cls == rules.CLASS_INPATIENT, F.col("encounter_length_hours"))).alias("los_n"),
        F.max(F.when(cls == rules.CLASS_INPATIENT, F.col("encounter_length_hours"))).alias("los_max"),
        F.max(F.when(cls == rules.CLASS_ED, F.col("encounter_date"))).alias("last_ed"),
        F.max(F.when(cls == rules.CLASS_INPATIENT, F.col("encounter_date"))).alias("last_ip"),
        F.max("encounter_date").alias("last_any"),
    )

    def n(flag):
        return F.count_if(F.coalesce(F.col(flag), F.lit(False)))

    counts = per_encounter.groupBy("patient_id").agg(
        F.count("encounter_id").alias("total_encounters_12mo"),
        n("ed").alias("ed_visits_12mo"),
        n("ip").alias("ip_admissions_12mo"),
        n("amb").alias("ambulatory_visits_12mo"),
        n("vr").alias("telehealth_visits_12mo"),
        n("prev").alias("preventable_ed_visits_12mo"),
        n("after").alias("after_hours_visits_12mo"),
        n("weekend").alias("weekend_visits_12mo"),
        (F.sum("los_sum") / F.sum("los_n")).alias("avg_ip_los_hours"),
        F.max("los_max").alias("max_ip_los_hours"),
        F.max("last_ed").alias("last_ed_date"),
        F.max("last_ip").alias("last_ip_date"),
        F.max("last_any").alias("last_encounter_date_12mo"),
    )
    readmissions = inpatient_readmissions(window, readmission_days)
    return (counts.join(readmissions.select("patient_id", "ip_30d_readmissions"),
                        "patient_id", "left")
            .withColumn("ip_30d_readmissions",
                        F.coalesce("ip_30d_readmissions", F.lit(0)).cast("bigint"))
            .select(*UTILIZATION_COUNT_COLUMNS))


POPULATION_STAT_COLUMNS = ("n_patients", "p50_ed", "p75_ed", "p90_ed", "p95_ed", "p50_ip",
                           "p90_ip", "avg_ed", "stddev_ed")


def population_stats(counts: DataFrame) -> DataFrame:
    """One row: exact interpolated percentiles of ED visits and admissions, mean, deviation.

    ``percentile`` keeps a count per distinct value and combines partially,
    so its state is as large as the number of distinct visit counts, not the
    number of patients. Percentiles are rounded to 9 places so that values
    such as 5.000000000000001 compare equal to the counts they stand for.
    The deviation is computed from exact integer sums, so it is the
    correctly rounded sample deviation whatever the order of summation.
    """
    ed = F.percentile(F.col("ed_visits_12mo"), [0.5, 0.75, 0.9, 0.95])
    ip = F.percentile(F.col("ip_admissions_12mo"), [0.5, 0.9])
    wide = "decimal(38,0)"
    x = F.col("ed_visits_12mo").cast(wide)
    stats = counts.agg(
        F.count(F.lit(1)).alias("n_patients"), ed.alias("ed"), ip.alias("ip"),
        F.avg("ed_visits_12mo").alias("avg_ed"),
        F.sum(x * x).alias("_ss"), F.sum(x).alias("_s"))
    # Sample deviation from exact integer sums: sqrt((n*ss - s^2) / (n*(n-1))).
    n = F.col("n_patients").cast(wide)
    variance = ((n * F.col("_ss") - F.col("_s") * F.col("_s")).cast("double")
                / (n * (n - 1)).cast("double"))
    stats = stats.withColumn("stddev_ed", F.when(F.col("n_patients") > 1, F.sqrt(variance)))
    return stats.select(
        "n_patients",
        *[F.round(F.get(F.col("ed"), i), 9).alias(n)
          for i, n in enumerate(("p50_ed", "p75_ed", "p90_ed", "p95_ed"))],
        *[F.round(F.get(F.col("ip"), i), 9).alias(n) for i, n in enumerate(("p50_ip", "p90_ip"))],
        F.col("avg_ed").cast("double"), F.col("stddev_ed").cast("double"),
    )


UTILIZATION_COLUMNS = (
    "patient_id", "age_years", "gender", "state", "urban_rural_classification",
    "n_chronic_conditions", "has_diabetes_t2", "has_hypertension", "n_active_medications",
    "total_encounters_12mo", "ed_visits_12mo", "ip_admissions_12mo", "ambulatory_visits_12mo",
    "telehealth_visits_12mo", "preventable_ed_visits_12mo", "after_hours_visits_12mo",
    "ip_30d_readmissions", "avg_ip_los_hours", "last_ed_date", "last_ip_date",
    "is_ed_high_utilizer", "is_ed_super_utilizer", "is_ip_high_utilizer", "ed_visits_zscore",
    "utilization_tier", "preventable_ed_rate", "_updated_at",
)

_DEFAULTED = ("total_encounters_12mo", "ed_visits_12mo", "ip_admissions_12mo",
              "ambulatory_visits_12mo", "telehealth_visits_12mo", "preventable_ed_visits_12mo",
              "after_hours_visits_12mo", "ip_30d_readmissions")


def utilization(spine: DataFrame, counts: DataFrame, stats: DataFrame, run_ts: dt.datetime
                ) -> DataFrame:
    """One row per spine patient with use, flags, z-score, tier and preventable-ED rate.

    Flags and tiers use the counts without defaults, so a patient with no
    encounter in the window has NULL flags and the ``no_ed_visits`` tier.
    The statistics are a single aggregated row: it is read once on the
    driver and its values enter the plan as literals, so the mart is one
    left join of the spine with the counts and every row is compared with
    constants.
    """
    rows = stats.take(2)
    if len(rows) != 1:
        raise ValueError(f"population statistics must be one row, got {len(rows)}")
    row = rows[0].asDict()

    def stat(name: str) -> Column:
        return F.lit(row[name]).cast("double")

    u = counts.select(*[F.col(c).alias(c if c == "patient_id" else f"u_{c}")
                        for c in counts.columns])
    joined = spine.join(u, "patient_id", "left")
    ed, ip = F.col("u_ed_visits_12mo"), F.col("u_ip_admissions_12mo")
    zscore = (F.when(stat("stddev_ed") > 0,
                     F.round((ed - stat("avg_ed")) / stat("stddev_ed"), 3))
              .otherwise(F.lit(0.0)))
    tier = (F.when(ed >= stat("p95_ed"), "super_utilizer")
            .when(ed >= stat("p90_ed"), "high_utilizer")
            .when(ed >= stat("p75_ed"), "moderate_utilizer")
            .when(ed > 0, "low_utilizer")
            .otherwise("no_ed_visits"))
    out = []
    for c in UTILIZATION_COLUMNS:
        if c in _DEFAULTED:
            out.append(F.coalesce(F.col(f"u_{c}"), F.lit(0).cast("bigint")).alias(c))
        elif c in ("avg_ip_los_hours", "last_ed_date", "last_ip_date"):
            out.append(F.col(f"u_{c}").alias(c))
        elif c == "is_ed_high_utilizer":
            out.append((ed >= stat("p90_ed")).alias(c))
        elif c == "is_ed_super_utilizer":
            out.append((ed >= stat("p95_ed")).alias(c))
        elif c == "is_ip_high_utilizer":
            out.append((ip >= stat("p90_ip")).alias(c))
        elif c == "ed_visits_zscore":
            out.append(zscore.alias(c))
        elif c == "utilization_tier":
            out.append(tier.alias(c))
        elif c == "preventable_ed_rate":
            out.append(F.when(ed > 0, round_ratio(F.col("u_preventable_ed_visits_12mo"), ed, 3))
                       .alias(c))
        elif c == "_updated_at":
            out.append(timestamp_literal(run_ts).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)
