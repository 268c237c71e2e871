"""Bringing the patient spine up to date after a load, instead of rebuilding it.

Only two kinds of patients need their summaries again: those with newly loaded rows, and those with an
encounter that has left the look-back window since. Everyone else keeps yesterday's row, in which only
the age and the days since the last encounter follow the date.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse import rules
from carepulse.config import DEFAULT, Params
from carepulse.functions import days_between, months_before, parse_date, parse_timestamp
from carepulse.operators import staging
from carepulse.operators.spine import SPINE_COLUMNS
from carepulse.plans.models import ClinicalModels
from carepulse.sources.tables import TableStore, read_raw

SOURCES = ("patients", "conditions", "encounters", "medication_requests")
#: Moves with the date for every patient, so it is not reported as a change.
DAILY = "days_since_last_encounter"


def patients_to_refresh(raw: dict[str, DataFrame], loaded: Column, before: dt.date, params: Params
                        ) -> DataFrame:
    """Ids of patients with rows that are ``loaded``, or whose encounters left the window since.

    ``before`` is the date of the previous spine.
    """
    ids = [raw[name].where(loaded).select("patient_id") for name in SOURCES]
    start = parse_timestamp(F.col("period_start"))
    first, last = (months_before(day, params.lookback_months).cast("timestamp_ntz")
                   for day in (before, params.as_of))
    moved = (start >= F.least(first, last)) & (start < F.greatest(first, last))
    return reduce(DataFrame.union, [*ids, raw["encounters"].where(moved).select("patient_id")]
                  ).distinct()


def refreshed_spine(spark: SparkSession, location: str, previous: DataFrame,
                    raw: dict[str, DataFrame], loaded: Column, before: dt.date,
                    params: Params = DEFAULT) -> DataFrame:
    """The spine of all rows in ``raw``, from the ``previous`` one of the rows not ``loaded``."""
    ids = patients_to_refresh(raw, loaded, before, params).persist(StorageLevel.MEMORY_AND_DISK)
    own = raw | {name: raw[name].join(ids, "patient_id", "left_semi").select(*raw[name].columns)
                 for name in SOURCES}
    again = ClinicalModels(spark, location, params, raw=own).patient_spine_plan
    days = F.coalesce(days_between(F.col("last_encounter_date"), params.as_of),
                      F.lit(rules.NEVER_DAYS).cast("bigint"))
    kept = previous.join(ids, "patient_id", "left_anti").withColumns({
        "age_years": staging.age_years(F.col("birth_date"), params.as_of), DAILY: days})
    return again.unionByName(kept.select(*SPINE_COLUMNS))


def spine_changes(spine: DataFrame, previous: DataFrame) -> DataFrame:
    """``spine`` with change (new, changed or same) and changed_columns since ``previous``."""
    old = previous.select(F.col("patient_id").alias("_id"), F.struct(*SPINE_COLUMNS).alias("_old"))
    differs = F.array_compact(F.array(*(
        F.when(~F.col(c).eqNullSafe(F.col(f"_old.{c}")), F.lit(c))
        for c in SPINE_COLUMNS if c != DAILY)))
    is_new = F.col("_id").isNull()
    columns = F.when(is_new, F.array().cast("array<string>")).otherwise(differs)
    change = F.when(is_new, "new").when(F.size(columns) > 0, "changed").otherwise("same")
    return spine.join(old, F.col("patient_id") == F.col("_id"), "left").select(
        *SPINE_COLUMNS, change.alias("change"), columns.alias("changed_columns"))


def refresh_patient_spine(spark: SparkSession, location: str, store: TableStore,
                          params: Params = DEFAULT) -> DataFrame:
    """Refresh the spine in ``store`` after the latest day's load; each patient with what changed.

    The latest day is that of the newest row in the four tables. The spine of all earlier rows, as of
    the day before ``as_of``, is written first. The refreshed spine becomes the next version of the
    same table, so the earlier one can be read until it is complete.
    """
    raw = {name: read_raw(spark, location, name) for name in SOURCES}
    day = parse_date(F.col("_ingested_at"))
    latest = reduce(DataFrame.union, [t.select(day.alias("day")) for t in raw.values()]).agg(
        F.max("day")).first()[0]
    loaded = F.coalesce(day == F.lit(latest).cast("date"), F.lit(False))
    before = params.as_of - dt.timedelta(days=1)
    earlier = ClinicalModels(spark, location, params.with_(as_of=before),
                             raw={name: t.where(~loaded) for name, t in raw.items()})
    previous = store.publish("refreshed_spine", earlier.patient_spine_plan)
    spine = store.publish("refreshed_spine", refreshed_spine(
        spark, location, previous, raw, loaded, before, params))
    return spine_changes(spine, previous)
