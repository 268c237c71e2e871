"""The patient spine: one row per staged patient with all per-patient summaries.

Every summary is aggregated to one row per patient before it is joined, so
the joins never fan out. All three joins are on ``patient_id`` and the
summaries are already hash-partitioned on it, so the spine costs no extra
shuffle of the large resource tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse import rules
from carepulse.operators.summaries import CONDITION_FLAGS

DEMOGRAPHICS = ("patient_id", "last_name", "first_name", "birth_date", "age_years", "gender",
                "postal_code", "zip3", "state", "urban_rural_classification")
CONDITION_COUNTS = ("n_conditions_total", "n_chronic_conditions", "n_active_conditions")
ENCOUNTER_COUNTS = ("n_encounters_total", "n_encounters_12mo", "n_ed_visits_12mo",
                    "n_ip_visits_12mo", "n_ambulatory_visits_12mo")
MEDICATION_COUNTS = ("n_medications_total", "n_active_medications")

SPINE_COLUMNS = (DEMOGRAPHICS + CONDITION_COUNTS + tuple(f for f, _ in CONDITION_FLAGS)
                 + ENCOUNTER_COUNTS + ("last_encounter_date", "days_since_last_encounter")
                 + MEDICATION_COUNTS)


def patient_spine(patients: DataFrame, condition_summary: DataFrame,
                  encounter_summary: DataFrame, medication_summary: DataFrame) -> DataFrame:
    """Staged patients left-joined to the three summaries, with defaults for no rows.

    Missing counts are 0, flags false, days since the last encounter 9999,
    and the last encounter date stays NULL. Summary rows of patients that
    were never staged are dropped.
    """
    spine = (patients.select(*DEMOGRAPHICS)
             .join(condition_summary, "patient_id", "left")
             .join(encounter_summary.drop("n_unique_encounter_types"), "patient_id", "left")
             .join(medication_summary, "patient_id", "left"))
    zero = F.lit(0).cast("bigint")
    cols = []
    for c in SPINE_COLUMNS:
        if c in CONDITION_COUNTS + ENCOUNTER_COUNTS + MEDICATION_COUNTS:
            cols.append(F.coalesce(F.col(c), zero).alias(c))
        elif c.startswith("has_"):
            cols.append(F.coalesce(F.col(c), F.lit(False)).alias(c))
        elif c == "days_since_last_encounter":
            cols.append(F.coalesce(F.col(c), F.lit(rules.NEVER_DAYS).cast("bigint")).alias(c))
        else:
            cols.append(F.col(c))
    return spine.select(*cols)
