"""Gap closures between scoring runs, from the log of each run's care-gap statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gap_closure_trend(log: DataFrame) -> DataFrame:
    """Per run and care-gap type: gaps open, and gaps closed since the previous run.

    A gap's status in a run is the latest one logged, open when both are
    logged at that time; anything but open or closed is ignored. A closure
    counts in the run that first shows it, against the latest earlier run
    that holds the gap, because a gap left out of a run may still be open.

    The log is reduced to one row per run and gap before the window, which
    then orders one gap's runs at a time.
    """
    status = F.lower(F.trim("gap_status"))
    per_run = (log.where(status.isin("open", "closed"))
               .groupBy("patient_id", "condition_type", "run_date")
               .agg(F.max(F.struct("logged_at", (status == "open").alias("is_open"))).alias("last"))
               .select("patient_id", "condition_type", "run_date", "last.is_open"))
    runs_of_gap = Window.partitionBy("patient_id", "condition_type").orderBy("run_date")
    followed = per_run.select("run_date", "condition_type", "is_open",
                              F.lag("is_open").over(runs_of_gap).alias("was_open"))
    return followed.groupBy("run_date", "condition_type").agg(
        F.count_if("is_open").alias("open_gaps"),
        F.count_if(~F.col("is_open") & F.col("was_open")).alias("closed_gaps"))
