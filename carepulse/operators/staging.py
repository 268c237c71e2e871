"""Staging: typed, cleaned and filtered views of the raw resource tables.

Each stage is one ``select`` over the raw columns. Derived columns read the
raw value, not the cleaned column of the same name, so for example a ZIP
code with a leading space is classified ``rural``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse import rules
from carepulse.functions import (
    clean, contains_any, hour_boundaries, months_before, parse_date, parse_timestamp,
)
from carepulse.operators.latest import ingest_order, latest_per_key


def age_years(birth_date: Column, as_of: dt.date | Column) -> Column:
    """Calendar-year difference between ``as_of`` and the birth date, ignoring the birthday."""
    return (F.year(F.lit(as_of)) - F.year(birth_date)).cast("bigint")


def urban_rural(postal_code: Column) -> Column:
    """Area by the first character of the ZIP: urban, suburban, else rural (NULL too)."""
    first = F.substring(postal_code, 1, 1)
    return (F.when(first.isin(*rules.URBAN_ZIP_DIGITS), "urban")
            .when(first.isin(*rules.SUBURBAN_ZIP_DIGITS), "suburban")
            .otherwise("rural"))


def stage_patients(raw: DataFrame, as_of: dt.date) -> DataFrame:
    """One typed row per patient: the latest ingested version wins (ties: greatest _raw)."""
    latest = latest_per_key(raw, ["patient_id"],
                            ingest_order(F.col("_ingested_at")) + [F.col("_raw")],
                            columns=[c for c in raw.columns if c != "_raw"])
    postal = clean(F.col("postal_code"))
    birth = parse_date(F.col("birth_date"))
    return latest.select(
        "patient_id",
        clean(F.col("family_name")).alias("last_name"),
        clean(F.col("given_name")).alias("first_name"),
        birth.alias("birth_date"),
        age_years(birth, as_of).alias("age_years"),
        F.lower(F.col("gender")).alias("gender"),
        postal.alias("postal_code"),
        F.substring(postal, 1, 3).alias("zip3"),
        clean(F.col("city")).alias("city"),
        F.upper(clean(F.col("state"))).alias("state"),
        urban_rural(F.col("postal_code")).alias("urban_rural_classification"),
        "active",
        parse_timestamp(F.col("_ingested_at")).alias("_ingested_at"),
    )


def split_code_system(system: Column, code: Column) -> tuple[Column, Column]:
    """(icd10_code, snomed_code): the code under whichever system the name says."""
    upper = F.upper(system)
    icd10 = F.when(upper.contains("ICD-10") | upper.contains("ICD10"), code)
    snomed = F.when(upper.contains("SNOMED"), code)
    return icd10, snomed


def condition_category(icd10_code: Column) -> Column:
    """Category by case-sensitive ICD-10 prefix, first match wins; else ``other``."""
    expr = None
    for prefix, category in rules.CONDITION_CATEGORIES:
        test = icd10_code.startswith(prefix)
        expr = F.when(test, category) if expr is None else expr.when(test, category)
    return expr.otherwise(rules.CONDITION_CATEGORY_DEFAULT)


def chronic_membership(code: Column, chronic_code_matched: Column) -> Column:
    """True when the code matched the code set, false when unmatched, NULL for a NULL code."""
    return F.when(code.isNotNull(), chronic_code_matched.isNotNull())


def stage_conditions(raw: DataFrame, chronic_codes: DataFrame) -> DataFrame:
    """Typed clinically relevant, non-refuted conditions with codes split and categorised.

    The chronic flag is an exact match of the full ICD-10 code against the
    code set. The code set is small and fixed, so it is broadcast.
    """
    clinical = F.lower(F.col("clinical_status"))
    verification = F.lower(F.col("verification_status"))
    kept = raw.filter(
        clinical.isin(*rules.KEPT_CLINICAL_STATUSES)
        & verification.isNotNull()
        & ~verification.isin(*rules.DROPPED_VERIFICATION_STATUSES)
    )
    icd10, snomed = split_code_system(F.col("code_system"), F.col("code"))
    onset = parse_timestamp(F.col("onset_datetime"))
    typed = kept.select(
        "condition_id", "patient_id",
        clinical.alias("clinical_status"),
        verification.alias("verification_status"),
        F.upper(F.col("code_system")).alias("code_system"),
        F.col("code").alias("condition_code"),
        F.col("display").alias("condition_display"),
        icd10.alias("icd10_code"),
        snomed.alias("snomed_code"),
        onset.alias("onset_datetime"),
        F.trunc(F.to_date(onset), "month").alias("onset_month"),
        parse_date(F.col("recorded_date")).alias("recorded_date"),
        parse_timestamp(F.col("_ingested_at")).alias("_ingested_at"),
    )
    codes = F.broadcast(chronic_codes.select(F.col("icd10_code").alias("_chronic_code"))
                        .distinct())
    flagged = typed.join(codes, typed.icd10_code == codes._chronic_code, "left")
    return flagged.select(
        *[c for c in typed.columns],
        chronic_membership(F.col("icd10_code"), F.col("_chronic_code")).alias(
            "is_chronic_condition"),
        condition_category(F.col("icd10_code")).alias("condition_category"),
    )


def observation_category(loinc_code: Column, unit: Column) -> Column:
    """Measurement category from the code sets, a code prefix, then the unit."""
    expr = None
    for category, codes in rules.OBSERVATION_CODE_CATEGORIES:
        test = loinc_code.isin(*codes)
        expr = F.when(test, category) if expr is None else expr.when(test, category)
    for prefix, category in rules.OBSERVATION_PREFIX_CATEGORIES:
        expr = expr.when(loinc_code.startswith(prefix), category)
    for category, units in rules.OBSERVATION_UNIT_CATEGORIES:
        expr = expr.when(unit.isin(*units), category)
    return expr.otherwise(rules.OBSERVATION_CATEGORY_DEFAULT)


def stage_observations(raw: DataFrame) -> DataFrame:
    """Typed results, dropping cancelled, erroneous, status-less and undated ones."""
    status = F.lower(F.col("status"))
    effective = parse_timestamp(F.col("effective_datetime"))
    number = F.regexp_replace(F.col("value_quantity"), " ", "")
    # A cast alone would also take Java's "98.6F", "5d" and "NaN" for numbers.
    value = F.when(number.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"),
                   number.try_cast("double"))
    typed = raw.select(
        "observation_id", "patient_id",
        status.alias("status"),
        clean(F.col("loinc_code")).alias("loinc_code"),
        clean(F.col("display")).alias("display"),
        effective.alias("effective_datetime"),
        F.to_date(effective).alias("effective_date"),
        value.alias("value_quantity"),
        clean(F.col("value_unit")).alias("value_unit"),
        clean(F.col("value_code")).alias("value_code"),
        clean(F.col("value_display")).alias("value_display"),
        F.upper(clean(F.col("interpretation"))).alias("interpretation_code"),
        observation_category(F.col("loinc_code"), F.col("value_unit")).alias(
            "observation_category"),
        parse_timestamp(F.col("_ingested_at")).alias("_ingested_at"),
    )
    return typed.filter(
        F.col("status").isNotNull()
        & ~F.col("status").isin(*rules.DROPPED_OBSERVATION_STATUSES)
        & F.col("effective_datetime").isNotNull()
    )


def in_lookback(date: Column, as_of: dt.date, months: int) -> Column:
    """On or after ``as_of`` minus ``months`` months; no upper bound."""
    return date >= months_before(as_of, months)


def is_weekend(start: Column) -> Column:
    return F.dayofweek(start).isin(1, 7)


def is_after_hours(start: Column) -> Column:
    """Hour 18-23 or 0-6, so 06:59 is after hours and 07:00 is not."""
    hour = F.hour(start)
    return hour.between(18, 23) | hour.between(0, 6)


def is_preventable_ed(class_code: Column, type_display: Column) -> Column:
    """Emergency visit whose type mentions neither trauma nor cardiac arrest (three-valued)."""
    lowered = F.lower(type_display)
    test = F.upper(class_code) == F.lit(rules.CLASS_ED)
    for term in rules.NON_PREVENTABLE_ED_TERMS:
        test = test & ~lowered.contains(term)
    return test


def stage_encounters(raw: DataFrame, as_of: dt.date, lookback_months: int = 12) -> DataFrame:
    """Typed finished encounters with length, weekend, after-hours and preventable-ED flags."""
    start = parse_timestamp(F.col("period_start"))
    end = parse_timestamp(F.col("period_end"))
    typed = raw.select(
        "encounter_id", "patient_id",
        F.lower(F.col("status")).alias("status"),
        F.upper(clean(F.col("class_code"))).alias("class_code"),
        clean(F.col("class_display")).alias("class_display"),
        clean(F.col("type_code")).alias("type_code"),
        clean(F.col("type_display")).alias("type_display"),
        start.alias("period_start"),
        end.alias("period_end"),
        F.to_date(start).alias("encounter_date"),
        hour_boundaries(start, end).alias("encounter_length_hours"),
        is_weekend(start).alias("is_weekend_encounter"),
        is_after_hours(start).alias("is_after_hours"),
        is_preventable_ed(F.col("class_code"), F.col("type_display")).alias(
            "is_potentially_preventable_ed"),
        in_lookback(F.to_date(start), as_of, lookback_months).alias("is_last_12mo"),
        parse_timestamp(F.col("_ingested_at")).alias("_ingested_at"),
    )
    return typed.filter((F.col("status") == "finished") & F.col("period_start").isNotNull())


def medication_class(display: Column) -> Column:
    """Drug class by substring of the lower-cased display, first list matched wins."""
    lowered = F.lower(display)
    expr = None
    for name, terms in rules.MEDICATION_CLASSES:
        test = contains_any(lowered, terms)
        expr = F.when(test, name) if expr is None else expr.when(test, name)
    return expr.otherwise(rules.MEDICATION_CLASS_DEFAULT)


def is_beers_medication(display: Column) -> Column:
    """Display names a potentially inappropriate drug for older adults; NULL stays NULL."""
    return contains_any(F.lower(display), rules.BEERS_TERMS)


def stage_medications(raw: DataFrame, as_of: dt.date, lookback_months: int = 12) -> DataFrame:
    """Typed real orders in usable states, with drug class and the Beers flag."""
    intent = F.lower(F.col("intent"))
    status = F.lower(F.col("status"))
    kept = raw.filter(intent.isin(*rules.KEPT_MEDICATION_INTENTS)
                      & status.isin(*rules.KEPT_MEDICATION_STATUSES))
    authored = parse_date(F.col("authored_on"))
    return kept.select(
        "medication_request_id", "patient_id",
        status.alias("status"),
        intent.alias("intent"),
        clean(F.col("rxnorm_code")).alias("rxnorm_code"),
        clean(F.col("medication_display")).alias("medication_display"),
        authored.alias("authored_on"),
        in_lookback(authored, as_of, lookback_months).alias("is_last_12mo"),
        clean(F.col("dosage_text")).alias("dosage_text"),
        medication_class(F.col("medication_display")).alias("medication_class"),
        is_beers_medication(F.col("medication_display")).alias("is_beers_criteria_med"),
        parse_timestamp(F.col("_ingested_at")).alias("_ingested_at"),
    )
