"""Training rows whose features show each patient as they were when the prediction was due.

A label says in retrospect whether a gap closed, so features taken today would contain what happened
since. Here each patient is taken once per cutoff, as a patient of its own that has only the records
dated up to then. The usual models then run over these patients, with the cutoff as their date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.config import DEFAULT, Params
from carepulse.functions import parse_timestamp
from carepulse.operators import model as M
from carepulse.plans.models import ClinicalModels
from carepulse.sources.tables import read_raw, read_table

HORIZON_DAYS = 30
#: The time of a record in each raw table; patients have none.
RECORD_TIMES = {"patients": None, "conditions": "onset_datetime",
                "observations": "effective_datetime", "encounters": "period_start",
                "medication_requests": "authored_on"}
COLUMNS = ("patient_id", "condition_type", "labelled_at", *M.TRAINING_COLUMNS[2:])


def as_of_cutoffs(raw: DataFrame, time: str | None, cutoffs: DataFrame) -> DataFrame:
    """The rows of ``raw`` once per cutoff of their patient, without those dated later.

    ``cutoffs`` has patient_id, cutoff and patient_at, the id of the patient at that time, which
    replaces the patient's. Undated rows are kept.
    """
    joined = raw.join(cutoffs, "patient_id")
    if time is not None:
        at = parse_timestamp(F.col(time))
        joined = joined.where(at.isNull() | (at <= F.col("cutoff")))
    return joined.select(*(F.col("patient_at" if c == "patient_id" else c).alias(c)
                           for c in raw.columns))


def point_in_time_training_set(spark: SparkSession, location: str, params: Params = DEFAULT,
                               horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """One row per labelled care gap and time of the label, with features from ``horizon_days`` before.

    Of several labels at one time, the positive one wins, then the one with more providers. Labels
    without a time are left out, as are gaps whose last result was under 30 days old.
    """
    labels = read_table(spark, location, "gap_labels").where("labelled_at IS NOT NULL")
    cutoff = F.col("labelled_at") - F.expr(f"INTERVAL {int(horizon_days)} DAYS")
    best = F.max(F.struct(M.LABEL, F.col("n_unique_providers_12mo").isNotNull().alias("known"),
                          "n_unique_providers_12mo"))
    labels = labels.groupBy(*M.KEYS, "labelled_at").agg(best.alias("label")).select(
        *M.KEYS, "labelled_at", "label", cutoff.alias("cutoff"),
        F.concat("patient_id", F.lit("|"), cutoff.cast("string")).alias("patient_at"))
    cutoffs = labels.select("patient_id", "cutoff", "patient_at").distinct()
    raw = {name: as_of_cutoffs(read_raw(spark, location, name), time, cutoffs)
           for name, time in RECORD_TIMES.items()}
    date = F.to_date(F.substring_index("patient_id", "|", -1))
    models = ClinicalModels(spark, location, params.with_(as_of=date), raw=raw)
    rows = M.scoring_rows(models.care_gaps, models.encounter_summary).withColumnRenamed(
        "patient_id", "patient_at")
    providers = F.coalesce("label.n_unique_providers_12mo", "_default_providers").cast("bigint")
    return rows.join(labels, ["patient_at", "condition_type"]).withColumns({
        "n_unique_providers_12mo": providers, M.LABEL: F.col(f"label.{M.LABEL}")}).select(*COLUMNS)
