"""Which patients are due for a refresh from the exchanges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions import parse_timestamp, timestamp_literal


def stale_patients(patients: DataFrame, run_ts: dt.datetime, hours: int = 23,
                   limit: int = 5000) -> DataFrame:
    """Patients not ingested in the last ``hours``: never-parsed first, then oldest, then ID.

    The latest ingestion per patient counts, so a patient refreshed since
    the cut-off is not stale even with older rows. ``orderBy().limit()``
    keeps the first ``limit`` rows per task before merging, so only
    ``limit`` rows per task ever move; ``rank`` is numbered over those.
    """
    last = patients.groupBy("patient_id").agg(
        F.max(parse_timestamp(F.col("_ingested_at"))).alias("last_ingested_at"))
    cutoff = timestamp_literal(run_ts) - F.expr(f"INTERVAL {int(hours)} HOURS")
    stale = last.where(F.col("last_ingested_at").isNull()
                       | (F.col("last_ingested_at") < cutoff))
    order = [F.col("last_ingested_at").asc_nulls_first(), F.col("patient_id").asc()]
    top = stale.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "patient_id", "last_ingested_at")
