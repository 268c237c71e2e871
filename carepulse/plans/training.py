"""Weekly training and daily scoring of the gap-closure model."""

from __future__ import annotations

import datetime as dt
import json
import math
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions import round_half_even, timestamp_literal
from carepulse.operators import evaluation as ev
from carepulse.operators import model as M

METRIC_COLUMNS = ("n_train", "n_test", "prevalence", "roc_auc", "average_precision",
                  "threshold", "precision_at_threshold", "recall_at_threshold",
                  "f1_at_threshold", "cv_auc_mean", "cv_auc_std")


def outer_folds(train: DataFrame, folds: int, seed: int) -> DataFrame:
    """The training part with its cross-validation fold in ``_outer``."""
    return M.stratified_folds(train, folds, seed + 100).withColumnRenamed("fold", "_outer")


def held_out_aucs(base: DataFrame, models: list[M.CalibratedModel]) -> DataFrame:
    """One summary row of the ROC-AUC of each model on the outer fold that it was fitted without."""
    def one(fold: int) -> float | None:
        held = base.where(F.col("_outer") == fold).drop("_outer")
        scored = models[fold].predict(held).withColumnRenamed(M.LABEL, "label")
        return ev.roc_auc(scored, score="probability", places=12).first()["roc_auc"]

    with ThreadPoolExecutor(max_workers=len(models)) as pool:
        values = [a for a in pool.map(one, range(len(models))) if a is not None]
    mean = sum(values) / len(values) if values else None
    std = math.sqrt(sum((a - mean) ** 2 for a in values) / len(values)) if values else None
    row = (len(models), mean, std, min(values, default=None), max(values, default=None))
    return base.sparkSession.createDataFrame(
        [row], "n_folds int, auc_mean double, auc_std double, auc_min double, auc_max double")


def cross_validate_auc(train: DataFrame, folds: int = 5, settings: M.GBTSettings = M.GBTSettings(),
                       seed: int = 42) -> DataFrame:
    """Stratified k-fold ROC-AUC of the whole calibrated procedure; one summary row.

    The models of all folds grow together, tree by tree.
    """
    base = outer_folds(train, folds, seed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parts = [base.where(F.col("_outer") != f).drop("_outer") for f in range(folds)]
        return held_out_aucs(base, M.fit_calibrated_sets(parts, folds, settings, seed))
    finally:
        base.unpersist()


def evaluate(scored: DataFrame, threshold: float, places: int = 4) -> dict:
    """Held-out metrics of scored rows with ``probability`` and ``label`` columns."""
    auc = ev.roc_auc(scored, score="probability", places=places).first()
    ap = ev.average_precision(scored, score="probability", places=places).first()
    th = ev.threshold_metrics(scored, F.col("probability") >= threshold, "label", threshold,
                              places).first()
    return {"n_test": auc["n_rows"], "prevalence": th["prevalence"], "roc_auc": auc["roc_auc"],
            "average_precision": ap["average_precision"], "threshold": float(threshold),
            "precision_at_threshold": th["precision"], "recall_at_threshold": th["recall"],
            "f1_at_threshold": th["f1"]}


def train_gap_model(training: DataFrame, model_path: str, metrics_path: str,
                    threshold: float = 0.65, seed: int = 42,
                    settings: M.GBTSettings = M.GBTSettings(), folds: int = 5
                    ) -> DataFrame:
    """Split, fit the calibrated model, cross-validate, evaluate, save model and metrics."""
    spark = training.sparkSession
    split = M.stratified_split(training, 0.2, seed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = split.where(~F.col("is_test")).drop("is_test")
        test = split.where(F.col("is_test")).drop("is_test")
        n_train = train.count()
        # The final model and those of the cross-validation are fitted in the same passes.
        base = outer_folds(train, folds, seed).persist(StorageLevel.MEMORY_AND_DISK)
        parts = [base.where(F.col("_outer") != f).drop("_outer") for f in range(folds)]
        model, *others = M.fit_calibrated_sets([train, *parts], folds, settings, seed)
        model.save(model_path)
        metrics = evaluate(model.predict(test).withColumnRenamed(M.LABEL, "label"), threshold)
        cv = held_out_aucs(base, others).first()
        base.unpersist()
    finally:
        split.unpersist()
    metrics.update({
        "n_train": n_train,
        "cv_auc_mean": None if cv["auc_mean"] is None else round(cv["auc_mean"], 4),
        "cv_auc_std": None if cv["auc_std"] is None else round(cv["auc_std"], 4),
    })
    row = tuple(metrics[c] for c in METRIC_COLUMNS)
    out = spark.createDataFrame([row], "n_train bigint, n_test bigint, prevalence double, "
                                       "roc_auc double, average_precision double, "
                                       "threshold double, precision_at_threshold double, "
                                       "recall_at_threshold double, f1_at_threshold double, "
                                       "cv_auc_mean double, cv_auc_std double")
    out.coalesce(1).write.mode("overwrite").json(metrics_path)
    print("gap model metrics:", json.dumps(metrics, default=str))
    return out


def score(model: M.CalibratedModel, rows: DataFrame, run_ts: dt.datetime,
          threshold: float = 0.65) -> DataFrame:
    """Score rows: the score rounded half to even to 4 places, the flag from the unrounded p."""
    p = model.predict(rows, "p")
    return p.select(
        "patient_id", "condition_type",
        round_half_even(F.col("p"), 4).alias("gap_risk_score"),
        (F.col("p") >= F.lit(threshold)).alias("high_risk_flag"),
        timestamp_literal(run_ts).alias("scored_at"))


def write_predictions(scores: DataFrame, directory: str, run_date: dt.date) -> str:
    """Write the run's prediction file: CSV with a header, flag as 0/1, highest score first.

    The file is a dated folder of CSV parts, each with its header. The sort
    range-partitions the rows, so the parts in name order hold the rows in
    score order, and no single task writes the whole run.
    """
    path = f"{directory}/predictions_{run_date.isoformat()}"
    (scores.select("patient_id", "condition_type", "gap_risk_score",
                   F.col("high_risk_flag").cast("int").alias("high_risk_flag"), "scored_at")
     .orderBy(F.col("gap_risk_score").desc(), "patient_id", "condition_type")
     .write.mode("overwrite").option("header", True).csv(path))
    return path


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read a prediction file back with its declared schema; a missing file is an error."""
    from carepulse import schemas
    df = spark.read.schema(schemas.PREDICTIONS_FILE).option("header", True).option(
        "mode", "FAILFAST").csv(path)
    return df.withColumn("high_risk_flag", F.col("high_risk_flag") == 1)


def log_flagged(scores: DataFrame) -> dict:
    row = scores.agg(F.count(F.lit(1)).alias("n"),
                     F.count_if("high_risk_flag").alias("flagged")).first()
    share = row["flagged"] / row["n"] if row["n"] else 0.0
    summary = {"n_scored": row["n"], "n_flagged": row["flagged"], "flagged_share": share}
    print("gap scoring:", json.dumps(summary))
    return summary
