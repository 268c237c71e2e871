"""How common the chronic conditions of the code set are among the patients."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def chronic_prevalence(patients: DataFrame, conditions: DataFrame, chronic_codes: DataFrame
                       ) -> DataFrame:
    """Per code of the set: patients with it, with it active, and with another code as well.

    A staged condition belongs to the code that its first three characters
    spell. Copies and reports by several sources are reduced to one row per
    patient and code, at most as many per patient as the set has codes.
    Codes that no patient has are kept with zeros; ``prevalence`` is the
    share of all staged patients, NULL when there are none.
    """
    codes = F.broadcast(chronic_codes.select("icd10_code"))
    found = conditions.select(
        "patient_id", F.substring("icd10_code", 1, 3).alias("icd10_code"),
        F.coalesce(F.col("clinical_status") == "active", F.lit(False)).alias("active"))
    per_patient = (found.join(codes, "icd10_code")
                   .groupBy("patient_id", "icd10_code").agg(F.bool_or("active").alias("active"))
                   .join(patients.select("patient_id"), "patient_id", "left_semi"))
    n_codes = F.count("*").over(Window.partitionBy("patient_id"))
    counts = per_patient.select("icd10_code", "active", n_codes.alias("n_codes")).groupBy(
        "icd10_code").agg(F.count("*").alias("n_patients"),
                          F.count_if("active").alias("n_active_patients"),
                          F.count_if(F.col("n_codes") > 1).alias("n_with_others"))
    everyone = patients.agg(F.count("*")).scalar()
    zero = F.lit(0).cast("bigint")
    out = chronic_codes.join(counts, "icd10_code", "left").select(
        "icd10_code", "condition_name", "condition_category",
        *[F.coalesce(c, zero).alias(c)
          for c in ("n_patients", "n_active_patients", "n_with_others")])
    return out.select("*", F.try_divide(F.col("n_patients").cast("double"),
                                        everyone.cast("double")).alias("prevalence"))
