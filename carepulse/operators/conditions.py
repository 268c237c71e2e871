"""Chronic-condition flags and cross-source condition deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions import epoch_micros


def flag_chronic(conditions: DataFrame, chronic_codes: DataFrame) -> DataFrame:
    """Chronic membership of each staged condition, exactly and by 3-character prefix.

    ``is_chronic_exact`` compares the full code, so ``E11.9`` is not chronic;
    ``is_chronic_prefix`` compares its first three characters. Both are NULL
    for a NULL code. The code set is small and fixed, so it is broadcast.
    """
    codes = chronic_codes.groupBy("icd10_code").agg(
        F.min("condition_category").alias("category"))
    exact = F.broadcast(codes.select(F.col("icd10_code").alias("_exact")))
    prefix = F.broadcast(codes.select(F.col("icd10_code").alias("_prefix"),
                                      F.col("category").alias("_category")))
    rows = conditions.select("condition_id", "patient_id", "icd10_code")
    joined = (rows.join(exact, rows.icd10_code == exact._exact, "left")
              .join(prefix, F.substring(rows.icd10_code, 1, 3) == prefix._prefix, "left"))
    code = F.col("icd10_code")
    return joined.select(
        "condition_id", "patient_id", "icd10_code",
        F.when(code.isNotNull(), F.col("_exact").isNotNull()).alias("is_chronic_exact"),
        F.when(code.isNotNull(), F.col("_prefix").isNotNull()).alias("is_chronic_prefix"),
        F.col("_category").alias("chronic_category"),
    )


DEDUPED_COLUMNS = (
    "condition_id", "patient_id", "clinical_status", "verification_status", "code_system",
    "condition_code", "condition_display", "icd10_code", "snomed_code", "icd10_chapter",
    "onset_datetime", "onset_month", "recorded_date", "is_chronic_condition",
    "condition_category", "source_hie_count", "multi_hie_confirmed", "dedup_key", "_ingested_at",
)


def dedupe_conditions(conditions: DataFrame) -> DataFrame:
    """One row per (patient, ICD-10 category, onset month), with its confirming row count.

    The kept row is the first by: longest code, earliest onset, earliest
    recorded date, smallest condition id, latest ingestion, smallest status,
    with NULLs last at every step. It is chosen with one ``min`` over a
    struct of sort keys, an aggregate that Spark combines before the
    shuffle, so a large group never lands whole in one task. A NULL month is
    a group of its own and gets a NULL ``dedup_key``.
    """
    rows = conditions.where(F.col("icd10_code").isNotNull()).withColumn(
        "icd10_chapter", F.substring("icd10_code", 1, 3))
    staged = [c for c in conditions.columns]
    ingested = epoch_micros(F.col("_ingested_at"))
    order = F.struct(
        (-F.length("icd10_code")).alias("k1"),
        F.col("onset_datetime").isNull().alias("k2n"), F.col("onset_datetime").alias("k2"),
        F.col("recorded_date").isNull().alias("k3n"), F.col("recorded_date").alias("k3"),
        F.col("condition_id").isNull().alias("k4n"), F.col("condition_id").alias("k4"),
        ingested.isNull().alias("k5n"), (-ingested).alias("k5"),
        F.col("clinical_status").isNull().alias("k6n"), F.col("clinical_status").alias("k6"),
        F.struct(*[F.col(c) for c in staged]).alias("row"),
    )
    grouped = rows.groupBy("patient_id", "icd10_chapter", "onset_month").agg(
        F.min(order).alias("best"), F.count(F.lit(1)).alias("source_hie_count"))
    out = grouped.select("icd10_chapter", "source_hie_count",
                         *[F.col(f"best.row.{c}").alias(c) for c in staged])
    key = F.when(F.col("onset_month").isNotNull(), F.concat(
        F.col("patient_id"), F.lit("|"), F.col("icd10_chapter"), F.lit("|"),
        F.date_format("onset_month", "yyyy-MM")))
    return out.select(
        *[c if c != "dedup_key" else key.alias("dedup_key")
          for c in DEDUPED_COLUMNS if c not in ("multi_hie_confirmed",)],
        (F.col("source_hie_count") > 1).alias("multi_hie_confirmed"),
    ).select(*DEDUPED_COLUMNS)
