"""Open care gaps per provider, in the order in which they are worth working on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_providers(care_team: DataFrame, as_of: dt.date) -> DataFrame:
    """Each patient's providers on ``as_of``, once each; ``ended_on`` is the first day without."""
    day = F.lit(as_of)
    return care_team.where((F.col("assigned_on") <= day)
                           & (F.col("ended_on").isNull() | (F.col("ended_on") > day))).select(
        "patient_id", "provider_id").distinct()


def provider_gap_worklist(gaps: DataFrame, scores: DataFrame, care_team: DataFrame,
                          as_of: dt.date) -> DataFrame:
    """One row per open gap and current provider, ranked within the provider.

    Gaps without a current provider form a list of their own, with a NULL
    provider. The highest score comes first and gaps without a score last,
    then the longest overdue, then the patient and the care-gap type.

    A pooled team, or the gaps that nobody looks after, can be a large share
    of all rows. Each list is therefore cut into sections that follow its
    order (hundredths of the score; for gaps without one, days and the start
    of the patient id), ranked per section and moved on by the rows before it.
    """
    open_gaps = gaps.where("gap_flag").select("patient_id", "condition_type",
                                              "days_since_gap_obs", "risk_tier")
    rows = (open_gaps.join(current_providers(care_team, as_of), "patient_id", "left")
            .join(scores.select("patient_id", "condition_type", "gap_risk_score"),
                  ["patient_id", "condition_type"], "left"))
    unscored = F.col("gap_risk_score").isNull()
    rows = rows.select("*", F.struct(
        unscored.alias("unscored"), (-F.floor(F.col("gap_risk_score") * 100)).alias("score"),
        F.when(unscored, -F.col("days_since_gap_obs")).alias("days"),
        F.when(unscored, F.substring("patient_id", 1, 2)).alias("patient")).alias("section"))

    sizes = rows.groupBy("provider_id", "section").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("provider_id").orderBy("section").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col("provider_id").alias("_provider"),
                           F.col("section").alias("_section"),
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    in_section = Window.partitionBy("provider_id", "section").orderBy(
        F.col("gap_risk_score").desc_nulls_last(), F.col("days_since_gap_obs").desc(),
        "patient_id", "condition_type")
    ranked = rows.select("*", F.row_number().over(in_section).alias("place"))
    same = (F.col("provider_id").eqNullSafe(F.col("_provider"))
            & F.col("section").eqNullSafe(F.col("_section")))
    return ranked.join(offsets, same).select(
        "provider_id", (F.col("before") + F.col("place")).cast("int").alias("rank"), "patient_id",
        "condition_type", "days_since_gap_obs", "risk_tier", "gap_risk_score")
