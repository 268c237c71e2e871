"""Summaries, reports and lists on a few made-up rows, with results worked out by hand."""

import datetime as dt
from types import SimpleNamespace

import pytest

from carepulse.operators import conditions, evaluation, events, gaps, latest, refresh
from carepulse.plans.models import ClinicalModels
from carepulse.sources.tables import TableStore, work_dir
from pyspark.sql import functions as F
from rows import chronic_codes, raw, table
from test_marts import AS_OF, PARAMS, RUN_TS, condition, models, obs, patient


def encounter(eid, pid, cls, start, **kw):
    return {"encounter_id": eid, "patient_id": pid, "status": "finished", "class_code": cls,
            "period_start": start, "period_end": start, **kw}


@pytest.fixture(scope="module")
def clinic(spark):
    """Ann: type 2 diabetes twice over, hypertension, old HbA1c. Bob: diabetes, recent HbA1c."""
    return models(
        spark,
        [patient("ann"), patient("bob", birth_date="1990-01-01"), patient("cat")],
        [condition("a1", "ann", "E11", onset_datetime="2020-01-05"),
         condition("a2", "ann", "E11.9", onset_datetime="2020-01-20"),
         condition("a3", "ann", "I10", clinical_status="resolved"),
         condition("b1", "bob", "E11.9")],
        [obs("o1", "ann", "4548-4", "2024-01-01"), obs("o2", "bob", "4548-4", "2025-04-01")],
        [encounter("e1", "ann", "EMER", "2025-03-01T10:00:00", type_code="t1"),
         encounter("e2", "ann", "AMB", "2025-04-01T10:00:00", type_code="t2"),
         encounter("e3", "ann", "IMP", "2023-01-01T10:00:00", type_code="t2")],
        [{"medication_request_id": "m1", "patient_id": "ann", "intent": "order",
          "status": "active", "authored_on": "2025-01-01"},
         {"medication_request_id": "m2", "patient_id": "ann", "intent": "order",
          "status": "stopped", "authored_on": "2025-01-01"}])


def test_summaries_per_patient(clinic):
    ann = clinic.condition_summary.where("patient_id = 'ann'").first()
    assert (ann.n_conditions_total, ann.n_active_conditions) == (3, 2)
    assert (ann.has_diabetes_t2, ann.has_hypertension, ann.has_ckd) == (True, True, False)
    ann = clinic.encounter_summary.where("patient_id = 'ann'").first()
    assert (ann.n_encounters_total, ann.n_encounters_12mo, ann.n_ed_visits_12mo,
            ann.n_ip_visits_12mo, ann.n_ambulatory_visits_12mo) == (3, 2, 1, 0, 1)
    assert (ann.days_since_last_encounter, ann.n_unique_encounter_types) == (5, 2)
    ann = clinic.medication_summary.first()
    assert (ann.n_medications_total, ann.n_active_medications) == (2, 1)


def test_deduplicated_spine_counts_a_condition_once(clinic):
    rows = {r.patient_id: r.n_conditions_total for r in clinic.patient_spine_deduped.collect()}
    assert rows == {"ann": 2, "bob": 1, "cat": 0}


def test_hba1c_gaps_of_diabetic_patients(clinic):
    found = gaps.hba1c_gaps(clinic.stage_patients, clinic.stage_conditions,
                            clinic.stage_observations, AS_OF)
    rows = {r.patient_id: (r.days_since_gap_obs, r.gap_flag, r.risk_tier) for r in found.collect()}
    assert rows == {"ann": (461, True, "high"), "bob": (5, False, "low")}


def test_cohort_members_and_reports(clinic):
    members = {(r.patient_id, r.condition_type): r.ed_visits_12mo
               for r in clinic.cohort_members.collect()}
    assert set(members) == {("ann", "diabetes"), ("ann", "hypertension"), ("bob", "diabetes")}
    assert members["ann", "diabetes"] == 1
    assert clinic.gaps_with_utilization.count() == 3
    rows = {r.condition_type: r for r in clinic.gaps_by_cohort.collect()}
    diabetes = rows["diabetes"]
    assert (diabetes.total_patients, diabetes.patients_with_gap, diabetes.gap_rate_pct,
            diabetes.avg_days_overdue) == (2, 1, 50.0, 461.0)
    assert rows["hypertension"].critical_gaps == 1
    bands = [r.gap_rate_pct for r in clinic.gaps_by_age_band.collect()]
    assert sorted(bands) == [0.0, 100.0, 100.0]
    tiers = clinic.gaps_by_utilization_tier.agg(F.sum("patient_count")).first()[0]
    kinds = [r.analysis_type for r in clinic.care_gap_report.collect()]
    assert kinds[:2] == ["by_cohort"] * 2 and set(kinds[2:]) <= {"by_utilization_tier"}
    assert tiers <= 3


def test_a_measure_can_have_its_own_days(spark, clinic):
    own = PARAMS.with_(measure_gap_days={"diabetes": 500})
    changed = ClinicalModels(spark, "unused", own, raw=clinic._raw)
    flags = {(r.patient_id, r.condition_type): r.gap_flag for r in changed.care_gaps.collect()}
    assert flags == {("ann", "diabetes"): False, ("ann", "hypertension"): True,
                     ("bob", "diabetes"): False}
    with pytest.raises(ValueError, match="diabetis"):
        gaps.overdue_days(365, {"diabetis": 90})


def test_latest_version_of_each_resource(spark):
    rows = [patient("p", _ingested_at="2025-01-01T00:00:00", _raw="old"),
            patient("p", _ingested_at="2025-02-01T00:00:00", _raw="new"),
            patient("p", _ingested_at="soon", _raw="odd")]
    found = latest.latest_resource_versions({"patients": raw(spark, "patients", rows)}).collect()
    assert [(r.resource_id, r._raw, r.n_versions) for r in found] == [("p", "new", 3)]


def test_chronic_flags_by_full_code_and_by_prefix(spark):
    rows = spark.createDataFrame([("1", "p", "I10"), ("2", "p", "E11.9"), ("3", "p", "Z00"),
                                  ("4", "p", None)],
                                 "condition_id string, patient_id string, icd10_code string")
    found = {r.condition_id: (r.is_chronic_exact, r.is_chronic_prefix)
             for r in conditions.flag_chronic(rows, chronic_codes(spark)).collect()}
    assert found == {"1": (True, True), "2": (False, True), "3": (False, False),
                     "4": (None, None)}


def test_code_set_from_a_csv_file(spark, scratch):
    with open(f"{scratch}/codes.csv", "w", encoding="utf-8") as file:
        file.write("icd10_code,condition_name,condition_category\nZ99,made up,test\n")
    found = ClinicalModels(spark, "unused", PARAMS.with_(code_set=f"{scratch}/codes.csv"))
    assert [r.icd10_code for r in found.raw("chronic_codes").collect()] == ["Z99"]


def test_stale_patients_in_order(spark):
    times = {"fresh": "2025-04-06T00:00:00", "old": "2025-04-01T00:00:00",
             "older": "2025-03-01T00:00:00", "never": "unknown"}
    rows = [patient(p, _ingested_at=t) for p, t in times.items()]
    rows.append(patient("fresh", _ingested_at="2020-01-01T00:00:00"))
    found = refresh.stale_patients(raw(spark, "patients", rows), RUN_TS, limit=2).collect()
    assert [(r["rank"], r.patient_id) for r in found] == [(1, "never"), (2, "older")]


def test_score_summary_counts_distinct_rows(spark):
    day = dt.date(2025, 4, 1)
    batches = spark.createDataFrame(
        [(day, "a", "diabetes", 0.9, 1), (day, "a", "diabetes", 0.9, 1),
         (day, "b", "diabetes", 0.1, 0), (day, "c", "diabetes", 0.7, 1)],
        "run_date date, patient_id string, condition_type string, gap_risk_score double, "
        "high_risk_flag int")
    labels = table(spark, "gap_labels", [
        {"patient_id": "a", "condition_type": "diabetes", "gap_closed_30d": 1},
        {"patient_id": "b", "condition_type": "diabetes", "gap_closed_30d": 0}])
    row = evaluation.score_summary(batches, labels).first()
    assert (row.n_scored, row.n_flagged, row.flagged_share) == (3, 2, 0.6667)
    assert (row.n_labelled, row.prevalence) == (2, 0.5)


def test_flagged_scores_become_events(spark, clinic):
    scores = spark.createDataFrame(
        [("ann", "diabetes", 0.9, True), ("bob", "diabetes", 0.1, False),
         ("cat", "diabetes", 0.9, True)],
        "patient_id string, condition_type string, gap_risk_score double, high_risk_flag boolean")
    found = events.care_gap_events(scores, clinic.care_gaps, "clinic").collect()
    assert [(r.distinct_id, r.days_since_obs, r.gap_type, r.ml_risk_score) for r in found] == [
        ("clinic", 461, "4548-4", 0.9)]
    assert len(found[0].patient_hash) == 64


def test_interleaved_builds_keep_their_own_spine(spark, clinic, scratch):
    store = TableStore(spark, scratch)
    first = ClinicalModels(spark, "unused", PARAMS, store=store, raw=clinic._raw)
    later = ClinicalModels(spark, "unused", PARAMS.with_(as_of=dt.date(2035, 4, 6)), store=store,
                           raw=clinic._raw)
    assert first.patient_spine_path != later.patient_spine_path
    ages = [m.patient_spine.where("patient_id = 'bob'").first().age_years for m in (first, later)]
    assert ages[1] - ages[0] == 10


def test_outputs_need_shared_storage_on_a_cluster():
    def session(master, **conf):
        return SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master=master))

    local = {"spark.sql.warehouse.dir": "file:/tmp/warehouse"}
    assert work_dir(session("local[2]", **local)) == "file:/tmp/warehouse/carepulse"
    with pytest.raises(ValueError, match="carepulse.work.dir"):
        work_dir(session("spark://host:7077", **local))
    shared = {**local, "spark.checkpoint.dir": "/shared"}
    assert work_dir(session("spark://host:7077", **shared)) == "/shared/carepulse"
