"""Score evaluation: ROC-AUC, average precision, threshold metrics and run summaries.

Ranking metrics need running totals over scores in order. Rows are first
aggregated to one row per distinct score; running totals are then computed
per score range (ranges cut at approximate quantiles) and shifted by the
totals of the lower ranges. No window ever spans all rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions import round_ratio
from carepulse.operators.latest import latest_per_key

LABEL_KEYS = ("patient_id", "condition_type")


def latest_labels(labels: DataFrame) -> DataFrame:
    """One label per (patient, condition type): latest ``labelled_at``, then the larger label."""
    ts = F.col("labelled_at")
    order = [ts.isNotNull(), ts, F.col("gap_closed_30d"), F.col("n_unique_providers_12mo")]
    return latest_per_key(labels, LABEL_KEYS, order)


def evaluation_set(batches: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct scored rows of the latest run, each with its key's label; unlabelled dropped."""
    latest_run = batches.agg(F.max("run_date").alias("run_date"))
    rows = (batches.join(F.broadcast(latest_run), "run_date", "left_semi")
            .select("patient_id", "condition_type", "gap_risk_score", "high_risk_flag")
            .distinct())
    chosen = latest_labels(labels).select(*LABEL_KEYS, F.col("gap_closed_30d").alias("label"))
    return rows.join(chosen, list(LABEL_KEYS))


def running_totals(df: DataFrame, order: Column, values: list[str], n_ranges: int = 64
                   ) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows ordered at or before each row.

    ``df`` has one row per distinct ``order`` value. Ranges are cut at
    approximate quantiles of ``order``; each range is summed on its own and
    offset by the exact totals of the ranges before it.
    """
    keyed = df.withColumn("_k", order)
    probs = [i / n_ranges for i in range(1, n_ranges)]
    bounds = sorted(set(keyed.approxQuantile("_k", probs, 0.001))) if probs else []
    cut = F.array(*[F.lit(float(b)) for b in bounds]) if bounds else F.array().cast(
        "array<double>")
    ranged = keyed.withColumn("_r", F.size(F.filter(cut, lambda b: b < F.col("_k"))))
    totals = ranged.groupBy("_r").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    # One row per range: a bounded table, so an ordered window over it is cheap.
    before = Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_r", *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0))
                                    .alias(f"_o_{v}") for v in values])
    inside = Window.partitionBy("_r").orderBy("_k").rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(v).over(inside).alias(f"_l_{v}") for v in values])
    return (local.join(F.broadcast(offsets), "_r")
            .select(*df.columns, *[(F.col(f"_o_{v}") + F.col(f"_l_{v}")).alias(f"cum_{v}")
                                   for v in values]))


def score_counts(scored: DataFrame, score: str, label: str) -> DataFrame:
    return scored.groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))


def roc_auc(scored: DataFrame, score: str = "gap_risk_score", label: str = "label",
            places: int = 4) -> DataFrame:
    """One row: n_rows, n_positive and the ROC-AUC with ties counted half.

    AUC = sum over scores of pos(s) * (2 * neg(below s) + neg(s)) / (2 P N),
    an exact ratio of integers, rounded half away from zero.
    """
    counts = score_counts(scored, score, label)
    cum = running_totals(counts, F.col("score"), ["neg"])
    # The totals and the area in one aggregate over the running totals.
    # Products of two counts pass the range of a bigint at a few billion rows.
    wide = "decimal(19,0)"
    below = 2 * (F.col("cum_neg") - F.col("neg")) + F.col("neg")
    out = cum.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                  F.sum((F.col("pos").cast(wide) * below.cast(wide)).cast("decimal(28,0)"))
                  .alias("twice_area"))
    p, n = F.coalesce(F.col("P"), F.lit(0)), F.coalesce(F.col("N"), F.lit(0))
    pairs = (2 * p).cast(wide) * n.cast(wide)
    return out.select(
        (p + n).cast("bigint").alias("n_rows"), p.cast("bigint").alias("n_positive"),
        F.when((p > 0) & (n > 0), round_ratio(F.col("twice_area"), pairs, places)).alias(
            "roc_auc"))


def average_precision(scored: DataFrame, score: str = "gap_risk_score", label: str = "label",
                      places: int = 4) -> DataFrame:
    """One row: n_rows, n_positive and the step-wise average precision over distinct scores.

    AP = sum over distinct scores s, highest first, of pos(s) / P * TP(>= s) / n(>= s).
    """
    counts = score_counts(scored, score, label).withColumn("n", F.col("pos") + F.col("neg"))
    cum = running_totals(counts, -F.col("score"), ["pos", "n"])
    out = cum.agg(F.sum("pos").alias("P"), F.sum("n").alias("N"),
                  F.sum(F.col("pos") * F.col("cum_pos") / F.col("cum_n")).alias("s"))
    p = F.coalesce(F.col("P"), F.lit(0))
    return out.select(
        F.coalesce(F.col("N"), F.lit(0)).cast("bigint").alias("n_rows"),
        p.cast("bigint").alias("n_positive"),
        F.when(p > 0, F.round(F.col("s") / p, places)).alias("average_precision"))


def threshold_metrics(scored: DataFrame, predicted: Column, label: str = "label",
                      threshold: float = 0.65, places: int = 4) -> DataFrame:
    """Positive-class precision, recall and F1 of a 0/1 prediction; 0 when undefined."""
    y = F.col(label) == 1
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(y).alias("pos"),
        F.count_if(predicted & y).alias("tp"), F.count_if(predicted & ~y).alias("fp"),
        F.count_if(~predicted & y).alias("fn"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")

    def ratio(a, b):
        return F.coalesce(round_ratio(a, b, places), F.lit(0.0))

    return agg.select(
        F.lit(float(threshold)).alias("threshold"), F.col("n").alias("n_test"),
        ratio(F.col("pos"), F.col("n")).alias("prevalence"),
        ratio(tp, tp + fp).alias("precision"), ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def score_summary(batches: DataFrame, labels: DataFrame, places: int = 4) -> DataFrame:
    """Per run: distinct rows scored, flagged and their share, labelled rows and prevalence."""
    rows = batches.select("run_date", "patient_id", "condition_type", "gap_risk_score",
                          "high_risk_flag").distinct()
    chosen = latest_labels(labels).select(*LABEL_KEYS, F.col("gap_closed_30d").alias("label"))
    joined = rows.join(chosen, list(LABEL_KEYS), "left")
    agg = joined.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count_if(F.col("high_risk_flag") == 1).alias("n_flagged"),
        F.count("label").alias("n_labelled"),
        F.sum("label").alias("n_positive"))
    return agg.select(
        "run_date", "n_scored", "n_flagged",
        round_ratio(F.col("n_flagged"), F.col("n_scored"), places).alias("flagged_share"),
        "n_labelled",
        round_ratio(F.col("n_positive"), F.col("n_labelled"), places).alias("prevalence"),
    ).orderBy("run_date")
