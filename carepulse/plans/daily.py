"""The daily chain: stale patients, ingestion, model build, checks, scoring, upsert, events.

Each step reads what the previous one wrote. Scoring, publishing and events
run only when every data check passed; otherwise the run reports the
failing checks and stops there, leaving the published scores untouched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse import rules, schemas
from carepulse.config import DEFAULT, Params
from carepulse.operators import events, model as model_ops, refresh, scores
from carepulse.plans import build, ingest, training
from carepulse.plans.catch_up import without_loaded
from carepulse.plans.checks import run_checks
from carepulse.sources.tables import TableStore, _FS, read_table

STEP_SCHEMA = "step string, status string, n_rows bigint"


def daily_run(spark: SparkSession, location: str, root: str, params: Params = DEFAULT,
              model_path: str | None = None, block_on_failed_checks: bool = True) -> DataFrame:
    """Run the chain over the tables at ``location``, writing everything under ``root``.

    Runs of later days on the same ``root`` continue from the tables that the earlier ones left. A
    day whose run was neither broken off nor blocked is not run again; its steps are returned.
    ``model_path`` names a model saved by the training job; without one,
    the scoring step is skipped.
    """
    fs = _FS(spark, root)
    summary_path = f"{root}/steps/{params.run_ts.date().isoformat()}"
    if fs.exists(f"{summary_path}/_SUCCESS"):
        return spark.read.schema(STEP_SCHEMA).json(summary_path)
    steps: list[tuple[str, str, int]] = []
    store = TableStore(spark, f"{root}/tables")
    # A load is a folder of its own and counts once the list of its bundles is complete. What a
    # load that broke off has written is never read, and its bundles are loaded again.
    loads = [f"{root}/loads/{name}" for name in fs.children(f"{root}/loads")
             if fs.exists(f"{root}/loads/{name}/bundles/_SUCCESS")]

    def raw_table(name: str) -> DataFrame:
        """The landed rows and those that this and earlier runs appended."""
        base = read_table(spark, location, name)
        appended = [p for load in loads if fs.exists(p := f"{load}/raw/{name}")]
        if appended:
            base = base.unionByName(spark.read.schema(schemas.RAW[name]).parquet(*appended))
        return base

    stale = refresh.stale_patients(raw_table("patients"), params.run_ts,
                                   params.stale_hours, params.stale_limit)
    stale_path = store.write("stale_patients", stale)
    stale = spark.read.parquet(stale_path)
    steps.append(("stale_patients", "ok", stale.count()))

    # A delivery is loaded once: its resources would otherwise repeat in the raw tables each day.
    bundles = read_table(spark, location, "fhir_bundles").join(
        stale.select("patient_id").distinct(), "patient_id", "left_semi")
    if loads:
        bundles = without_loaded(bundles, [f"{load}/bundles" for load in loads])
    load = f"{root}/loads/{uuid.uuid4().hex}"
    loaded = ingest.ingest_requested_patients(
        bundles, stale.select("patient_id"), params.run_ts,
        f"{load}/raw", f"{load}/quarantine", rules.RESOURCE_TYPES, None, None)
    bundles.select("bundle_id", "received_at", "patient_id").distinct().write.parquet(
        f"{load}/bundles")
    loads.append(load)
    steps.append(("ingest", "ok", sum(r["appended"] for r in loaded.collect())))

    raw = {name: raw_table(name) for name in schemas.RAW}
    built, models = build.build_all_models(spark, location, store, params, raw=raw)
    steps.append(("build_all_models", "ok", built.agg(F.sum("row_count")).first()[0]))

    checked = {n: models.model(n) for n in ("stage_patients", "stage_conditions",
                                              "stage_observations", "care_gaps", "utilization",
                                              "population_health")}
    summary = run_checks(checked, raw["encounters"], f"{root}/checks")
    failed = summary.where(~F.col("passed")).count()
    steps.append(("run_data_tests", "passed" if failed == 0 else "failed", failed))

    if failed and block_on_failed_checks:
        steps.append(("score_gaps", "blocked", 0))
    elif model_path is None or not model_ops.model_exists(spark, model_path):
        steps.append(("score_gaps", "skipped", 0))
    else:
        model = model_ops.CalibratedModel.load(spark, model_path)
        rows = model_ops.features_for_scoring(models.care_gaps, models.encounter_summary)
        scored = training.score(model, rows, params.run_ts, params.threshold)
        file_path = training.write_predictions(scored, f"{root}/predictions",
                                               params.run_ts.date())
        new_scores = training.read_predictions(spark, file_path)
        steps.append(("score_gaps", "ok", new_scores.count()))
        batch = new_scores.select(
            "patient_id", "condition_type", "gap_risk_score",
            F.col("high_risk_flag").cast("int").alias("high_risk_flag"), "scored_at",
            F.lit(params.run_ts.date()).alias("run_date"))
        current = (store.read("gap_scores") if store.exists("gap_scores")
                   else read_table(spark, location, "gap_scores"))
        published = scores.publish_scores(store, current, batch)
        steps.append(("upsert_scores", "ok", published.count()))
        flagged = events.care_gap_events(published, models.care_gaps, params.customer_id)
        store.write("care_gap_events", flagged)
        steps.append(("care_gap_events", "ok", store.read("care_gap_events").count()))
    result = spark.createDataFrame(steps, STEP_SCHEMA).coalesce(1)
    if ("score_gaps", "blocked", 0) not in steps:
        result.write.mode("overwrite").json(summary_path)
    return result
