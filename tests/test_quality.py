import datetime as dt

from carepulse.operators import quality
from carepulse.plans.checks import run_checks
from rows import raw


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def clean_models(spark):
    pats = frame(spark, [("p1", dt.date(1950, 1, 1), "female", "urban"),
                         ("p2", dt.date(1960, 1, 1), "male", "rural")],
                 "patient_id string, birth_date date, gender string, "
                 "urban_rural_classification string")
    conds = frame(spark, [("c1", "p1", "active", "diabetes_t2")],
                  "condition_id string, patient_id string, clinical_status string, "
                  "condition_category string")
    obs = frame(spark, [("o1", "p1", "final")],
                "observation_id string, patient_id string, status string")
    gaps = frame(spark, [("g1", "p1", "diabetes", True, 400, "high")],
                 "care_gap_id string, patient_id string, condition_type string, "
                 "gap_flag boolean, days_since_gap_obs bigint, risk_tier string")
    util = frame(spark, [("p1", "low_utilizer"), ("p2", "no_ed_visits")],
                 "patient_id string, utilization_tier string")
    pop = frame(spark, [("h1", 0.5, 2)], "cohort_id string, gap_rate double, patient_count bigint")
    return {"stage_patients": pats, "stage_conditions": conds, "stage_observations": obs,
            "care_gaps": gaps, "utilization": util, "population_health": pop}


def test_all_checks_pass_on_clean_tables(spark, scratch):
    enc = raw(spark, "encounters", [{"encounter_id": "e", "patient_id": "p1",
                                     "status": "finished", "period_start": "2025-01-01"}])
    summary = run_checks(clean_models(spark), enc, scratch).collect()
    assert len(summary) == 33 and all(r.passed and r.all_passed for r in summary)


def test_each_kind_catches_a_planted_fault(spark, scratch):
    m = clean_models(spark)
    m["stage_patients"] = m["stage_patients"].unionByName(frame(
        spark, [("p1", None, "Female", "urban")], m["stage_patients"].schema))
    m["stage_conditions"] = m["stage_conditions"].unionByName(frame(
        spark, [("c2", "", "active", "other")], m["stage_conditions"].schema))
    m["care_gaps"] = m["care_gaps"].unionByName(frame(
        spark, [("g2", "p2", "diabetes", False, -5, "low")], m["care_gaps"].schema))
    enc = raw(spark, "encounters", [{"encounter_id": "e", "patient_id": "p1",
                                     "status": "Finished", "period_start": "2019-02-30"}])
    failures = {(r.check_id, r.failing_value): r.n_rows
                for r in quality.failing_rows(m, enc).collect()}
    assert failures[("not_null:stage_patients.birth_date", None)] == 1
    assert failures[("unique:stage_patients.patient_id", "p1")] == 2
    assert failures[("accepted_values:stage_patients.gender", "Female")] == 1
    assert failures[("relationships:stage_conditions.patient_id", "")] == 1
    assert failures[("between:care_gaps.days_since_gap_obs", "-5")] == 1
    assert failures[(quality.ENCOUNTER_DATES_CHECK, "2019-02-30")] == 1
    summary = {r.check_id: r for r in run_checks(m, enc, scratch).collect()}
    assert summary["unique:stage_patients.patient_id"].n_failures == 2
    assert not summary["between:care_gaps.days_since_gap_obs"].passed
    assert all(not r.all_passed for r in summary.values())


def test_a_missing_input_column_fails_only_the_checks_that_need_it(spark, data_dir, scratch):
    from carepulse import schemas
    from carepulse.plans import jobs
    for name in ("patients", "conditions", "observations", "encounters", "medication_requests",
                 "chronic_codes"):
        table = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        table = table.drop("type_display") if name == "encounters" else table
        table.write.parquet(f"{scratch}/{name}.parquet")
    assert "type_display" in schemas.TABLES["encounters"].fieldNames()
    found = {r.check_id: r for r in jobs.run_data_tests(spark, scratch).collect()}
    assert len(found) == 33 and not any(r.all_passed for r in found.values())
    for check, row in found.items():
        needs = any(m in check for m in ("care_gaps.", "utilization.", "population", "encounters."))
        assert (row.n_failures is None) == needs, check
        assert row.passed == (row.n_failures == 0)
