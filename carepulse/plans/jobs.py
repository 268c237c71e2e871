"""Runnable jobs over a folder of input tables.

Each job takes a Spark session and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns its result as a DataFrame.
Parameters default to :data:`carepulse.config.DEFAULT`. Jobs that publish
tables write them under :func:`carepulse.sources.tables.work_dir`.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from carepulse.config import DEFAULT, Params
from carepulse.operators import conditions, gaps, latest, utilization as util
from carepulse.plans import build
from carepulse.plans.models import TABLE_MODELS, ClinicalModels
from carepulse import rules, schemas
from carepulse.operators import evaluation as evaluation_ops
from carepulse.operators import events as ev_ops
from carepulse.operators import model as model_ops
from carepulse.operators import quality
from carepulse.operators import scores as score_ops
from carepulse.plans import ingest as ingest_jobs
from carepulse.plans import point_in_time, spine_refresh, training
from carepulse.sources import bundles as bundle_ops
from carepulse.sources import flatten as flatten_ops
from carepulse.sources.tables import ensure_checkpoint_dir, run_dir
from carepulse.sources.tables import TableStore, read_table, work_dir


def model_store(spark: SparkSession, location: str) -> TableStore:
    """The table store of builds over one input folder."""
    return TableStore(spark, lasting_dir(spark, location, "models"))


def lasting_dir(spark: SparkSession, location: str, name: str) -> str:
    """The folder in which each call of a job over one input folder goes on from the last."""
    return work_dir(spark, name, hashlib.md5(location.encode()).hexdigest()[:12])


def _models(spark, location, params=DEFAULT, publish=False) -> ClinicalModels:
    store = model_store(spark, location) if publish else None
    return ClinicalModels(spark, location, params, store=store)


# Staging ----------------------------------------------------------------------------------
def stage_patients(spark: SparkSession, location: str, params: Params = DEFAULT) -> DataFrame:
    return _models(spark, location, params).stage_patients


def stage_conditions(spark: SparkSession, location: str, params: Params = DEFAULT) -> DataFrame:
    return _models(spark, location, params).stage_conditions


def stage_observations(spark: SparkSession, location: str, params: Params = DEFAULT
                       ) -> DataFrame:
    return _models(spark, location, params).stage_observations


def stage_encounters(spark: SparkSession, location: str, params: Params = DEFAULT) -> DataFrame:
    return _models(spark, location, params).stage_encounters


def stage_medications(spark: SparkSession, location: str, params: Params = DEFAULT
                      ) -> DataFrame:
    return _models(spark, location, params).stage_medications


def latest_resource_versions(spark: SparkSession, location: str) -> DataFrame:
    raw = {name: read_table(spark, location, name)
           for name in ("patients", "conditions", "observations", "encounters",
                        "medication_requests")}
    return latest.latest_resource_versions(raw)


def flag_chronic_conditions(spark: SparkSession, location: str, params: Params = DEFAULT
                            ) -> DataFrame:
    m = _models(spark, location, params)
    return conditions.flag_chronic(m.stage_conditions, m.raw("chronic_codes"))


def deduped_conditions(spark: SparkSession, location: str, params: Params = DEFAULT
                       ) -> DataFrame:
    m = _models(spark, location, params)
    return model_store(spark, location).publish("deduped_conditions", m.deduped_conditions)


def medication_class_summary(spark: SparkSession, location: str, params: Params = DEFAULT
                             ) -> DataFrame:
    """Active orders per patient by drug class."""
    from carepulse.operators import medications
    return medications.medication_class_summary(_models(spark, location, params)
                                                .stage_medications)


def beers_medications_elderly(spark: SparkSession, location: str, params: Params = DEFAULT
                              ) -> DataFrame:
    """Patients aged 65 or more with an active potentially inappropriate order."""
    from carepulse.operators import medications
    m = _models(spark, location, params)
    return medications.beers_medications_elderly(m.stage_patients, m.stage_medications)


def chronic_prevalence(spark: SparkSession, location: str, params: Params = DEFAULT
                       ) -> DataFrame:
    """Patients with each chronic condition of the code set, and their share."""
    from carepulse.operators import prevalence
    m = _models(spark, location, params)
    return prevalence.chronic_prevalence(m.stage_patients, m.stage_conditions,
                                         m.raw("chronic_codes"))


def row_count_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Days on which a raw table received unusually many or few rows."""
    from carepulse.operators import load_volume
    return load_volume.row_count_anomalies(
        {name: read_table(spark, location, name) for name in schemas.RAW})


# Summaries and the spine --------------------------------------------------------------------
def condition_summary(spark: SparkSession, location: str, params: Params = DEFAULT
                      ) -> DataFrame:
    return _models(spark, location, params).condition_summary


def encounter_summary(spark: SparkSession, location: str, params: Params = DEFAULT
                      ) -> DataFrame:
    return _models(spark, location, params).encounter_summary


def medication_summary(spark: SparkSession, location: str, params: Params = DEFAULT
                       ) -> DataFrame:
    return _models(spark, location, params).medication_summary


def patient_spine(spark: SparkSession, location: str, params: Params = DEFAULT) -> DataFrame:
    m = _models(spark, location, params, publish=True)
    spine = m.patient_spine
    build.analyze(spark, m.patient_spine_path, "patient_spine")
    return spine


def refresh_patient_spine(spark: SparkSession, location: str, params: Params = DEFAULT
                          ) -> DataFrame:
    """The spine brought up to date after the latest load, and what changed for each patient."""
    return spine_refresh.refresh_patient_spine(spark, location, model_store(spark, location), params)


def patient_spine_deduped(spark: SparkSession, location: str, params: Params = DEFAULT
                          ) -> DataFrame:
    return _models(spark, location, params).patient_spine_deduped


# Care gaps ------------------------------------------------------------------------------------
def observation_recency(spark: SparkSession, location: str, params: Params = DEFAULT
                        ) -> DataFrame:
    return _models(spark, location, params).observation_recency


def care_gaps(spark: SparkSession, location: str, params: Params = DEFAULT) -> DataFrame:
    m = _models(spark, location, params, publish=True)
    return m.store.publish("care_gaps", m.care_gaps)


def observation_value_trend(spark: SparkSession, location: str, params: Params = DEFAULT
                            ) -> DataFrame:
    """Latest two final results per patient and care-gap measure code, and their change."""
    return gaps.observation_value_trend(_models(spark, location, params).stage_observations)


def hba1c_gaps(spark: SparkSession, location: str, params: Params = DEFAULT) -> DataFrame:
    m = _models(spark, location, params)
    return gaps.hba1c_gaps(m.stage_patients, m.stage_conditions, m.stage_observations,
                           params.as_of,
                           params.measure_gap_days.get("diabetes", params.gap_days))


def gap_closure_trend(spark: SparkSession, location: str) -> DataFrame:
    """Open gaps, and gaps closed since the previous run, per run and care-gap type."""
    from carepulse.operators import closures
    return closures.gap_closure_trend(read_table(spark, location, "gap_status_log"))


def provider_gap_worklist(spark: SparkSession, location: str, params: Params = DEFAULT
                          ) -> DataFrame:
    """Open care gaps of each provider's current patients, most promising first."""
    from carepulse.operators import worklist
    return worklist.provider_gap_worklist(
        care_gaps(spark, location, params), read_table(spark, location, "gap_scores"),
        read_table(spark, location, "care_team"), params.as_of)


# Utilization ------------------------------------------------------------------------------
def utilization_counts(spark: SparkSession, location: str, params: Params = DEFAULT
                       ) -> DataFrame:
    m = _models(spark, location, params)
    return util.utilization_counts(m.stage_encounters, params.readmission_days)


def inpatient_readmissions(spark: SparkSession, location: str, params: Params = DEFAULT
                           ) -> DataFrame:
    m = _models(spark, location, params)
    from pyspark.sql import functions as F
    window = m.stage_encounters.where(F.col("is_last_12mo"))
    return util.inpatient_readmissions(window, params.readmission_days)


def population_stats(spark: SparkSession, location: str, params: Params = DEFAULT
                     ) -> DataFrame:
    m = _models(spark, location, params)
    return util.population_stats(
        util.utilization_counts(m.stage_encounters, params.readmission_days))


def utilization(spark: SparkSession, location: str, params: Params = DEFAULT) -> DataFrame:
    m = _models(spark, location, params, publish=True)
    out = m.store.publish("utilization", m.utilization)
    m.utilization_counts.unpersist()
    return out


# Population health and reports ----------------------------------------------------------------
def cohort_members(spark: SparkSession, location: str, params: Params = DEFAULT) -> DataFrame:
    return _models(spark, location, params).cohort_members


def population_health(spark: SparkSession, location: str, params: Params = DEFAULT
                      ) -> DataFrame:
    m = _models(spark, location, params, publish=True)
    out = m.store.publish("population_health", m.population_health)
    m.utilization_counts.unpersist()
    return out


def gaps_with_utilization(spark: SparkSession, location: str, params: Params = DEFAULT
                          ) -> DataFrame:
    return _models(spark, location, params).gaps_with_utilization


def gaps_by_cohort(spark: SparkSession, location: str, params: Params = DEFAULT) -> DataFrame:
    return _models(spark, location, params).gaps_by_cohort


def gaps_by_utilization_tier(spark: SparkSession, location: str, params: Params = DEFAULT
                             ) -> DataFrame:
    return _models(spark, location, params).gaps_by_utilization_tier


def gaps_by_age_band(spark: SparkSession, location: str, params: Params = DEFAULT
                     ) -> DataFrame:
    return _models(spark, location, params).gaps_by_age_band


def care_gap_report(spark: SparkSession, location: str, params: Params = DEFAULT) -> DataFrame:
    return _models(spark, location, params).care_gap_report


def build_all_models(spark: SparkSession, location: str, params: Params = DEFAULT
                     ) -> DataFrame:
    result, _ = build.build_all_models(spark, location, model_store(spark, location), params)
    return result



# Bundles and ingestion ----------------------------------------------------------------------
def _bundles(spark, location):
    return read_table(spark, location, "fhir_bundles")


def _resources(spark, location):
    return bundle_ops.explode_bundles(_bundles(spark, location))


def explode_bundles(spark: SparkSession, location: str) -> DataFrame:
    return _resources(spark, location)


def split_bad_bundles(spark: SparkSession, location: str) -> DataFrame:
    _, rejected = bundle_ops.split_bad_bundles(_bundles(spark, location))
    path = run_dir(spark, "quarantine")
    rejected.write.parquet(path)
    return spark.read.parquet(path)


def scope_resources(spark: SparkSession, location: str, params: Params = DEFAULT) -> DataFrame:
    return bundle_ops.scope_resources(_resources(spark, location),
                                      read_table(spark, location, "requested_patients"),
                                      rules.RESOURCE_TYPES, params.scope_from, params.scope_to)


def _flatten(resource_type):
    def job(spark: SparkSession, location: str, params: Params = DEFAULT) -> DataFrame:
        return flatten_ops.FLATTENERS[resource_type][1](_resources(spark, location),
                                                        params.run_ts)
    job.__name__ = f"flatten_{flatten_ops.FLATTENERS[resource_type][0]}"
    job.__doc__ = f"Raw {flatten_ops.FLATTENERS[resource_type][0]} rows of the landed bundles."
    return job


flatten_patients = _flatten("Patient")
flatten_conditions = _flatten("Condition")
flatten_observations = _flatten("Observation")
flatten_encounters = _flatten("Encounter")
flatten_medication_requests = _flatten("MedicationRequest")


def resource_counts(spark: SparkSession, location: str) -> DataFrame:
    return bundle_ops.resource_counts(_resources(spark, location))


def consolidated_bundles(spark: SparkSession, location: str) -> DataFrame:
    """One bundle per patient with the newest version of each delivered resource."""
    return bundle_ops.consolidated_bundles(_bundles(spark, location))


def export_resources_json(spark: SparkSession, location: str) -> DataFrame:
    return ingest_jobs.export_resources_json(_resources(spark, location),
                                             run_dir(spark, "export"))


def ingest_bundles(spark: SparkSession, location: str, params: Params = DEFAULT) -> DataFrame:
    root = run_dir(spark, "ingest")
    return ingest_jobs.ingest_bundles(_bundles(spark, location), params.run_ts, f"{root}/raw",
                                      f"{root}/quarantine", f"{root}/status")


def ingest_bundles_stream(spark: SparkSession, location: str, params: Params = DEFAULT
                          ) -> DataFrame:
    from carepulse.streaming import bundles as stream
    root = lasting_dir(spark, location, "ingest_stream")
    query = stream.start_bundle_stream(spark, f"{location}/fhir_bundles.parquet",
                                       f"{root}/sink", f"{root}/checkpoint", params.run_ts)
    query.awaitTermination()
    return stream.read_stream_output(spark, f"{root}/sink", "status")


def ingest_requested_patients(spark: SparkSession, location: str, params: Params = DEFAULT,
                              dry_run: bool = False) -> DataFrame:
    root = run_dir(spark, "ingest_requested")
    return ingest_jobs.ingest_requested_patients(
        _bundles(spark, location), read_table(spark, location, "requested_patients"),
        params.run_ts, f"{root}/raw", f"{root}/quarantine", rules.RESOURCE_TYPES,
        params.scope_from, params.scope_to, dry_run)


def stale_patients(spark: SparkSession, location: str, params: Params = DEFAULT) -> DataFrame:
    from carepulse.operators.refresh import stale_patients as stale
    return stale(read_table(spark, location, "patients"), params.run_ts, params.stale_hours,
                 params.stale_limit)


# Data checks --------------------------------------------------------------------------------
class _ModelPlans(dict):
    """Models by name, each planned when a check first reads it; nothing is published."""

    def __init__(self, models) -> None:
        super().__init__()
        self._models = models

    def __missing__(self, name: str) -> DataFrame:
        self[name] = self._models.model(name)
        return self[name]


class _PublishedModels(_ModelPlans):
    """As above, but a mart is built and published when first read, so no check plans it again.

    A model that cannot be built fails only the checks that read it, and is tried once.
    """

    def __missing__(self, name: str) -> DataFrame:
        built = self._models.__dict__
        error = built.get(f"{name}: error")
        if error is not None:
            raise error
        try:
            if name in TABLE_MODELS:
                built[name] = self._models.store.publish(name, self._models.model(name))
            return super().__missing__(name)
        except Exception as failed:
            built[f"{name}: error"] = failed
            raise


def _plans(spark, location, params) -> _ModelPlans:
    return _ModelPlans(_models(spark, location, params))


def check_not_null(spark: SparkSession, location: str, params: Params = DEFAULT) -> DataFrame:
    return quality.not_null_failures(_plans(spark, location, params))


def check_unique(spark: SparkSession, location: str, params: Params = DEFAULT) -> DataFrame:
    return quality.unique_failures(_plans(spark, location, params))


def check_accepted_values(spark: SparkSession, location: str, params: Params = DEFAULT
                          ) -> DataFrame:
    return quality.accepted_value_failures(_plans(spark, location, params))


def check_relationships(spark: SparkSession, location: str, params: Params = DEFAULT
                        ) -> DataFrame:
    return quality.relationship_failures(_plans(spark, location, params))


def check_ranges(spark: SparkSession, location: str, params: Params = DEFAULT) -> DataFrame:
    return quality.range_failures(_plans(spark, location, params))


def check_encounter_dates(spark: SparkSession, location: str) -> DataFrame:
    return quality.check_encounter_dates(read_table(spark, location, "encounters"))


def run_data_tests(spark: SparkSession, location: str, params: Params = DEFAULT) -> DataFrame:
    from carepulse.plans.checks import run_checks
    models = _models(spark, location, params, publish=True)
    try:
        return run_checks(_PublishedModels(models), lambda: models.raw("encounters"),
                          run_dir(spark, "checks"))
    finally:
        if "utilization_counts" in models.__dict__:
            models.utilization_counts.unpersist()


# Events -----------------------------------------------------------------------------------
def validate_events(spark: SparkSession, location: str) -> DataFrame:
    return ev_ops.validate_events(read_table(spark, location, "product_events"))


def enrich_events(spark: SparkSession, location: str, params: Params = DEFAULT) -> DataFrame:
    found = read_table(spark, location, "product_events")
    ev_ops.log_missing_properties(found)
    return ev_ops.enrich_events(found, params.run_ts)


def customer_usage_report(spark: SparkSession, location: str) -> DataFrame:
    """Monthly product usage per customer; events with missing properties are logged."""
    from carepulse.operators import usage
    found = read_table(spark, location, "product_events")
    ev_ops.log_missing_properties(found)
    return usage.customer_usage_report(found)


def validate_events_stream(spark: SparkSession, location: str, params: Params = DEFAULT
                           ) -> DataFrame:
    from carepulse.streaming import events as stream
    root = lasting_dir(spark, location, "events_stream")
    query = stream.start_event_stream(spark, f"{location}/product_events.parquet",
                                      f"{root}/sink", f"{root}/checkpoint", params.run_ts)
    query.awaitTermination()
    return stream.read_event_output(spark, f"{root}/sink", "validation")


def consolidation_events(spark: SparkSession, location: str, params: Params = DEFAULT
                         ) -> DataFrame:
    m = _models(spark, location, params)
    return ev_ops.consolidation_events(m.stage_conditions, m.deduped_conditions,
                                       params.customer_id)


def care_gap_events(spark: SparkSession, location: str, params: Params = DEFAULT) -> DataFrame:
    m = _models(spark, location, params)
    return ev_ops.care_gap_events(read_table(spark, location, "gap_scores"), m.care_gaps,
                                  params.customer_id)


# Published scores -------------------------------------------------------------------------
def _evaluation_set(spark, location):
    return evaluation_ops.evaluation_set(read_table(spark, location, "score_batches"),
                                         read_table(spark, location, "gap_labels"))


def roc_auc(spark: SparkSession, location: str) -> DataFrame:
    return evaluation_ops.roc_auc(_evaluation_set(spark, location))


def average_precision(spark: SparkSession, location: str) -> DataFrame:
    return evaluation_ops.average_precision(_evaluation_set(spark, location))


def threshold_metrics(spark: SparkSession, location: str, params: Params = DEFAULT
                      ) -> DataFrame:
    from pyspark.sql import functions as F
    return evaluation_ops.threshold_metrics(_evaluation_set(spark, location),
                                            F.col("high_risk_flag") == 1, "label",
                                            params.threshold)


def score_summary(spark: SparkSession, location: str) -> DataFrame:
    return evaluation_ops.score_summary(read_table(spark, location, "score_batches"),
                                        read_table(spark, location, "gap_labels"))


def rank_outreach(spark: SparkSession, location: str, params: Params = DEFAULT) -> DataFrame:
    return score_ops.rank_outreach(read_table(spark, location, "gap_scores"), params.outreach_k)


def score_run_changes(spark: SparkSession, location: str) -> DataFrame:
    """Run-over-run changes of the prediction files per care-gap type."""
    return score_ops.score_run_changes(read_table(spark, location, "score_batches"))


def upsert_scores(spark: SparkSession, location: str) -> DataFrame:
    store = TableStore(spark, run_dir(spark, "scores"))
    return score_ops.publish_scores(store, read_table(spark, location, "gap_scores"),
                                    read_table(spark, location, "score_batches"))


# The gap-closure model ------------------------------------------------------------------------
def _training_set(spark, location, params):
    m = _models(spark, location, params)
    return model_ops.training_set(m.care_gaps, m.encounter_summary,
                                  read_table(spark, location, "gap_labels"))


def training_set(spark: SparkSession, location: str, params: Params = DEFAULT) -> DataFrame:
    return _training_set(spark, location, params)


def point_in_time_training_set(spark: SparkSession, location: str, params: Params = DEFAULT
                               ) -> DataFrame:
    """The training set with features from when the prediction was due, not from today."""
    return point_in_time.point_in_time_training_set(spark, location, params)


def stratified_split(spark: SparkSession, location: str, params: Params = DEFAULT) -> DataFrame:
    split = model_ops.stratified_split(_training_set(spark, location, params), 0.2, params.seed)
    return split.select("patient_id", "condition_type", "gap_closed_30d", "is_test")


def scale_numeric(spark: SparkSession, location: str, params: Params = DEFAULT) -> DataFrame:
    rows = _training_set(spark, location, params)
    pre = model_ops.Preprocessor.fit(rows)
    return rows.select("patient_id", "condition_type", *pre.scaled(rows))


def encode_categorical(spark: SparkSession, location: str, params: Params = DEFAULT
                       ) -> DataFrame:
    m = _models(spark, location, params)
    pre = model_ops.Preprocessor.fit(_training_set(spark, location, params))
    rows = model_ops.features_for_scoring(m.care_gaps, m.encounter_summary)
    return rows.select("patient_id", "condition_type", *pre.encoded())


def _split_parts(spark, location, params):
    from pyspark import StorageLevel
    from pyspark.sql import functions as F
    split = model_ops.stratified_split(_training_set(spark, location, params), 0.2,
                                       params.seed).persist(StorageLevel.MEMORY_AND_DISK)
    return (split, split.where(~F.col("is_test")).drop("is_test"),
            split.where(F.col("is_test")).drop("is_test"))


def fit_gbt(spark: SparkSession, location: str, params: Params = DEFAULT) -> DataFrame:
    ensure_checkpoint_dir(spark)
    split, train, test = _split_parts(spark, location, params)
    pre, gbt = model_ops.fit_gbt(train, model_ops.GBTSettings(seed=params.seed))
    out = model_ops.positive_probability(gbt, pre.features(test), "probability")
    return out.select("patient_id", "condition_type", "gap_closed_30d", "probability")


def calibrated_model(spark: SparkSession, location: str, params: Params = DEFAULT
                     ) -> DataFrame:
    ensure_checkpoint_dir(spark)
    split, train, test = _split_parts(spark, location, params)
    model = model_ops.fit_calibrated(train, 5, model_ops.GBTSettings(seed=params.seed),
                                     params.seed)
    out = model.predict(test)
    return out.select("patient_id", "condition_type", "gap_closed_30d", "probability")


def cross_validate_auc(spark: SparkSession, location: str, params: Params = DEFAULT
                       ) -> DataFrame:
    ensure_checkpoint_dir(spark)
    split, train, _ = _split_parts(spark, location, params)
    return training.cross_validate_auc(train, 5, model_ops.GBTSettings(seed=params.seed),
                                       params.seed)


def model_dir(spark: SparkSession, location: str) -> str:
    return lasting_dir(spark, location, "gap_model")


def train_gap_model(spark: SparkSession, location: str, params: Params = DEFAULT) -> DataFrame:
    ensure_checkpoint_dir(spark)
    root = model_dir(spark, location)
    return training.train_gap_model(_training_set(spark, location, params), f"{root}/model",
                                    f"{root}/metrics", params.threshold, params.seed,
                                    model_ops.GBTSettings(seed=params.seed))


def score_gaps(spark: SparkSession, location: str, params: Params = DEFAULT) -> DataFrame:
    ensure_checkpoint_dir(spark)
    root = model_dir(spark, location)
    path = f"{root}/model"
    if not model_ops.model_exists(spark, path):
        # No saved model for these inputs yet: fit the calibrated model as training would.
        _, train, _ = _split_parts(spark, location, params)
        model_ops.fit_calibrated(train, 5, model_ops.GBTSettings(seed=params.seed),
                                 params.seed).save(path)
    model = model_ops.CalibratedModel.load(spark, path)
    m = _models(spark, location, params)
    rows = model_ops.features_for_scoring(m.care_gaps, m.encounter_summary)
    scores = training.score(model, rows, params.run_ts, params.threshold)
    out = run_dir(spark, "predictions")
    file_path = training.write_predictions(scores, out, params.run_ts.date())
    training.log_flagged(training.read_predictions(spark, file_path))
    return training.read_predictions(spark, file_path)


def daily_care_gap_run(spark: SparkSession, location: str, params: Params = DEFAULT
                       ) -> DataFrame:
    from carepulse.plans.daily import daily_run
    return daily_run(spark, location, lasting_dir(spark, location, "daily"), params,
                     model_path=f"{model_dir(spark, location)}/model")


def catch_up_runs(spark: SparkSession, location: str, params: Params = DEFAULT) -> DataFrame:
    """The daily load, care gaps and score upsert for every day that has scores."""
    from carepulse.plans import catch_up
    return catch_up.catch_up_runs(spark, location, lasting_dir(spark, location, "catch_up"), params)
