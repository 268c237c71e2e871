"""The published score table: outreach ranking and the idempotent daily upsert."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions import round_ratio
from carepulse.sources.tables import TableStore

log = logging.getLogger(__name__)

KEYS = ("patient_id", "condition_type")
SCORE_COLUMNS = ("patient_id", "condition_type", "gap_risk_score", "high_risk_flag", "scored_at")


def rank_outreach(scores: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest-scored patients per care-gap type, ties broken by patient id.

    The ``rank <= k`` filter over ``row_number`` lets Spark keep only the
    top ``k`` per type in each task before the shuffle, so a type holding
    most of the rows still ships at most ``k`` rows per task.
    """
    w = Window.partitionBy("condition_type").orderBy(F.col("gap_risk_score").desc(),
                                                     F.col("patient_id").asc())
    ranked = scores.select("condition_type", F.row_number().over(w).alias("rank"),
                           "patient_id", "gap_risk_score", "high_risk_flag")
    return ranked.where(F.col("rank") <= k).select(
        "condition_type", F.col("rank").cast("int").alias("rank"), "patient_id",
        "gap_risk_score", "high_risk_flag")


def _run_rows(batches: DataFrame) -> DataFrame:
    """Distinct rows per run with the flag as a boolean, and whether the key conflicts."""
    rows = batches.select(
        "run_date", *KEYS, "gap_risk_score",
        (F.col("high_risk_flag").cast("int") == 1).alias("high_risk_flag"),
        "scored_at").distinct()
    per_key = rows.groupBy("run_date", *KEYS).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.max(F.struct("gap_risk_score", "high_risk_flag", "scored_at")).alias("v"))
    return per_key


def rejected_updates(batches: DataFrame) -> DataFrame:
    """Keys that a run holds with different values; those rows are not applied for that run."""
    return (_run_rows(batches).where(F.col("n_values") > 1)
            .select("run_date", *KEYS, "n_values"))


def upsert_scores(target: DataFrame, batches: DataFrame) -> DataFrame:
    """Apply the runs in run-date order: replace matching keys, insert new ones, keep the rest.

    Applying runs in order means each touched key ends with its latest
    applied run's values, so the whole sequence is one aggregate and one
    anti join rather than a loop over runs. Applying the same runs again
    gives the same table.
    """
    applied = _run_rows(batches).where(F.col("n_values") == 1)
    latest = applied.groupBy(*KEYS).agg(F.max(F.struct("run_date", "v")).alias("u")).select(
        *KEYS, F.col("u.v.gap_risk_score").alias("gap_risk_score"),
        F.col("u.v.high_risk_flag").alias("high_risk_flag"),
        F.col("u.v.scored_at").alias("scored_at"))
    kept = target.select(*SCORE_COLUMNS).join(latest.select(*KEYS), list(KEYS), "left_anti")
    return kept.unionByName(latest.select(*SCORE_COLUMNS))


def publish_scores(store: TableStore, target: DataFrame, batches: DataFrame) -> DataFrame:
    """Write the updated score table and, as ``rejected_scores``, the keys not applied."""
    rejected = store.publish("rejected_scores", rejected_updates(batches))
    n = rejected.count()
    if n:
        log.warning("%d score keys have conflicting values in one run and were not applied", n)
    return store.publish("gap_scores", upsert_scores(target, batches))


def score_run_changes(batches: DataFrame, places: int = 4) -> DataFrame:
    """Per scoring run and care-gap type: keys scored, new and dropped since the previous run.

    The previous run is the latest earlier ``run_date`` of any type. A key
    is new when the previous run did not score it for that type, and
    dropped when the previous run scored it and this one does not; both are
    NULL for the first run. ``n_conflicting`` counts keys the run holds
    with different values, ``n_flagged`` keys with a flagged row, and
    ``mean_score`` is the exact mean of the distinct (key, score) pairs,
    rounded half away from zero.

    Every step is keyed by run and key, so the work is spread like the
    score rows; only the list of run dates, one row per run, is ordered as
    a whole.
    """
    scale = 10 ** places
    rows = batches.select(
        "run_date", *KEYS, "gap_risk_score",
        (F.col("high_risk_flag").cast("int") == 1).alias("flagged"), "scored_at").distinct()
    score_units = F.round(F.col("gap_risk_score") * F.lit(float(scale))).cast("bigint")
    per_key = rows.groupBy("run_date", *KEYS).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.bool_or("flagged").alias("flagged"),
        F.sum_distinct(score_units).alias("score_units"),
        F.count_distinct(score_units).alias("n_scores"))
    # One row per run: a bounded table, so an ordered window over it is cheap.
    runs = batches.select("run_date").distinct().select(
        "run_date", F.lag("run_date").over(Window.orderBy("run_date")).alias("previous_run"))
    current = per_key.join(F.broadcast(runs), "run_date").withColumn("in_current", F.lit(True))
    previous = (per_key.select(F.col("run_date").alias("previous_run"), *KEYS)
                .join(F.broadcast(runs), "previous_run").withColumn("in_previous", F.lit(True)))
    both = current.join(previous, ["run_date", "previous_run", *KEYS], "full")
    has_previous = F.col("previous_run").isNotNull()
    in_current = F.coalesce("in_current", F.lit(False))
    in_previous = F.coalesce("in_previous", F.lit(False))
    agg = both.groupBy("run_date", "condition_type", "previous_run").agg(
        F.count_if(in_current).alias("n_keys"),
        F.count_if(in_current & ~in_previous).alias("_new"),
        F.count_if(in_previous & ~in_current).alias("_dropped"),
        F.count_if(F.coalesce(F.col("n_values") > 1, F.lit(False))).alias("n_conflicting"),
        F.count_if(F.coalesce("flagged", F.lit(False))).alias("n_flagged"),
        F.sum("score_units").alias("_units"), F.sum("n_scores").alias("_pairs"))
    return agg.select(
        "run_date", "condition_type", "previous_run", "n_keys",
        F.when(has_previous, F.col("_new")).alias("n_new"),
        F.when(has_previous, F.col("_dropped")).alias("n_dropped"),
        "n_conflicting", "n_flagged",
        round_ratio(F.col("_units"), F.col("_pairs") * F.lit(scale), places).alias("mean_score"))
