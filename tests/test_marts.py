import datetime as dt

from pyspark.sql import functions as F

from carepulse.config import Params
from carepulse.operators import gaps, utilization as util
from carepulse.plans.models import ClinicalModels
from rows import chronic_codes, raw

AS_OF = dt.date(2025, 4, 6)
RUN_TS = dt.datetime(2025, 4, 6, 6, 0)
PARAMS = Params(as_of=AS_OF, run_ts=RUN_TS)


def patient(pid, **kw):
    row = {"patient_id": pid, "given_name": "", "birth_date": "1950-01-01",
           "postal_code": "02139", "state": "MA", "gender": "female"}
    row.update(kw)
    return row


def condition(cid, pid, code, **kw):
    row = {"condition_id": cid, "patient_id": pid, "clinical_status": "active",
           "verification_status": "confirmed", "code_system": "icd-10-cm", "code": code}
    row.update(kw)
    return row


def obs(oid, pid, code, when, status="final"):
    return {"observation_id": oid, "patient_id": pid, "status": status, "loinc_code": code,
            "effective_datetime": when}


def models(spark, patients, conds=(), observations=(), encounters=(), meds=()):
    tables = {
        "patients": raw(spark, "patients", patients),
        "conditions": raw(spark, "conditions", list(conds)),
        "observations": raw(spark, "observations", list(observations)),
        "encounters": raw(spark, "encounters", list(encounters)),
        "medication_requests": raw(spark, "medication_requests", list(meds)),
        "chronic_codes": chronic_codes(spark),
    }
    return ClinicalModels(spark, "unused", PARAMS, raw=tables)


def test_readme_sample_rows_and_tier_boundaries(spark):
    pats = [patient(f"p{i}") for i in range(9)]
    conds = [condition(f"c{i}", f"p{i}", "E11") for i in range(9)] + [
        condition("h1", "p1", "I10")]
    observations = [
        obs("o0", "p0", "4548-4", "2024-01-15"),
        obs("o1", "p1", "8480-6", "2025-02-01"),
        obs("o2", "p2", "17856-6", "2023-09-10"),
        obs("o3", "p3", "4548-4", "2024-10-09"),
        obs("o4", "p4", "4548-4", "2024-10-08"),
        obs("o5", "p5", "4548-4", "2024-04-07"),
        obs("o6", "p6", "4548-4", "2024-04-06"),
        obs("o7", "p7", "4548-4", "2023-04-07"),
        obs("o8", "p8", "4548-4", "2024-01-01", status="amended"),
    ]
    m = models(spark, pats, conds, observations)
    rows = {(r.patient_id, r.condition_type): r for r in m.care_gaps.collect()}
    got = {k: (r.days_since_gap_obs, r.gap_flag, r.risk_tier) for k, r in rows.items()}
    assert got[("p0", "diabetes")] == (447, True, "high")
    assert got[("p1", "hypertension")] == (64, False, "low")
    assert got[("p2", "diabetes")] == (574, True, "high")
    assert got[("p3", "diabetes")] == (179, False, "low")
    assert got[("p4", "diabetes")] == (180, False, "medium")
    assert got[("p5", "diabetes")] == (364, False, "medium")
    assert got[("p6", "diabetes")] == (365, True, "high")
    assert got[("p7", "diabetes")] == (730, True, "critical")
    assert got[("p8", "diabetes")] == (9999, True, "critical")
    assert rows[("p8", "diabetes")].last_relevant_obs_date is None


def test_dedupe_keeps_most_specific_code_and_counts_sources(spark):
    conds = [condition("a", "p", "E11", onset_datetime="2024-01-03"),
             condition("b", "p", "E11.9", onset_datetime="2024-01-10"),
             condition("c", "p", "E11.65", onset_datetime="2024-01-20"),
             condition("d", "p", "I10"), condition("e", "p", "I10")]
    m = models(spark, [patient("p")], conds)
    rows = {r.icd10_chapter: r for r in m.deduped_conditions.collect()}
    assert rows["E11"].condition_id == "c" and rows["E11"].source_hie_count == 3
    assert rows["E11"].multi_hie_confirmed is True
    assert rows["E11"].dedup_key == "p|E11|2024-01"
    assert rows["I10"].source_hie_count == 2 and rows["I10"].dedup_key is None


def test_readmission_window_is_to_the_microsecond(spark):
    enc = [
        {"encounter_id": "s1", "patient_id": "p", "status": "finished", "class_code": "IMP",
         "period_start": "2025-01-01T08:00:00", "period_end": "2025-01-05T12:00:00"},
        {"encounter_id": "s2", "patient_id": "p", "status": "finished", "class_code": "IMP",
         "period_start": "2025-02-04T12:00:00", "period_end": "2025-02-06T12:00:00"},
        {"encounter_id": "s3", "patient_id": "q", "status": "finished", "class_code": "IMP",
         "period_start": "2025-01-01T08:00:00", "period_end": "2025-01-05T12:00:00"},
        {"encounter_id": "s4", "patient_id": "q", "status": "finished", "class_code": "IMP",
         "period_start": "2025-02-04T12:01:00", "period_end": None},
        {"encounter_id": "s5", "patient_id": "q", "status": "finished", "class_code": "IMP",
         "period_start": "2025-02-05T12:00:00", "period_end": "2025-02-06T12:00:00"},
    ]
    m = models(spark, [patient("p"), patient("q")], encounters=enc)
    window = m.stage_encounters.where(F.col("is_last_12mo"))
    got = {r.patient_id: (r.n_ip_stays, r.ip_30d_readmissions)
           for r in util.inpatient_readmissions(window, 30).collect()}
    # q: s4 is 30 days and one minute after s3; s5 follows s4, whose end is NULL.
    assert got == {"p": (2, 1), "q": (3, 0)}


def test_population_stats_and_tiers(spark):
    counts = spark.createDataFrame(
        [(f"p{i}", ed, 0) for i, ed in enumerate([0, 0, 1, 2, 7])],
        "patient_id string, ed_visits_12mo bigint, ip_admissions_12mo bigint")
    s = util.population_stats(counts).first()
    assert (s.p50_ed, s.p75_ed, s.p90_ed, s.p95_ed) == (1.0, 2.0, 5.0, 6.0)
    assert s.n_patients == 5 and s.avg_ed == 2.0
    enc = []
    for i, n in enumerate([0, 0, 1, 2, 7]):
        enc.append({"encounter_id": f"a{i}", "patient_id": f"p{i}", "status": "finished",
                    "class_code": "AMB", "period_start": "2025-03-01T10:00:00"})
        enc += [{"encounter_id": f"e{i}_{k}", "patient_id": f"p{i}", "status": "finished",
                 "class_code": "EMER", "type_display": "Cough",
                 "period_start": "2025-03-02T10:00:00"} for k in range(n)]
    m = models(spark, [patient(f"p{i}") for i in range(6)], encounters=enc)
    u = {r.patient_id: r for r in m.utilization.collect()}
    assert [u[f"p{i}"].utilization_tier for i in range(5)] == [
        "no_ed_visits", "no_ed_visits", "low_utilizer", "moderate_utilizer", "super_utilizer"]
    assert max(r.ed_visits_zscore for r in u.values() if r.ed_visits_zscore is not None) == 1.715
    # p5 has no encounter in the window: counts 0, flags NULL.
    assert u["p5"].ed_visits_12mo == 0 and u["p5"].is_ed_high_utilizer is None
    assert u["p5"].utilization_tier == "no_ed_visits" and u["p5"].ed_visits_zscore is None


def test_everyone_super_utilizer_without_ed_visits(spark):
    enc = [{"encounter_id": f"a{i}", "patient_id": f"p{i}", "status": "finished",
            "class_code": "AMB", "period_start": "2025-03-01T10:00:00"} for i in range(3)]
    m = models(spark, [patient(f"p{i}") for i in range(3)], encounters=enc)
    u = m.utilization.collect()
    assert {r.utilization_tier for r in u} == {"super_utilizer"}
    assert {r.ed_visits_zscore for r in u} == {0.0}


def test_spine_defaults_for_a_patient_without_rows(spark):
    m = models(spark, [patient("lonely")])
    r = m.patient_spine.first()
    assert (r.n_conditions_total, r.n_encounters_total, r.n_medications_total) == (0, 0, 0)
    assert r.days_since_last_encounter == 9999 and r.last_encounter_date is None
    assert r.has_diabetes_t2 is False


def test_population_health_null_state_and_subtotals(spark):
    pats = [patient("a", state=None), patient("b", state="NY", postal_code="45202"),
            patient("c", state="NY", birth_date="1990-05-05")]
    conds = [condition("x", "a", "E11"), condition("y", "b", "E11"), condition("z", "c", "E10")]
    m = models(spark, pats, conds)
    rows = m.population_health.collect()
    keyed = {(r.state, r.condition_type, r.urban_rural_classification): r for r in rows}
    assert ("UNKNOWN", "diabetes", "urban") in keyed and ("UNKNOWN", "diabetes", "ALL") in keyed
    assert ("ALL", "diabetes", "urban") in keyed and ("ALL", "diabetes", "ALL") in keyed
    assert len({r.cohort_id for r in rows}) == len(rows)
    total = keyed[("ALL", "diabetes", "ALL")]
    assert total.patient_count == 3
    by_state = [r for k, r in keyed.items() if k[0] != "ALL" and k[2] == "ALL"]
    assert sum(r.patient_count for r in by_state) == total.patient_count
    assert total.patient_count_65_plus == 2


def test_spine_has_one_row_per_patient(spark):
    pats = [patient("a"), patient("a", given_name="again",
                                  _ingested_at="2026-03-01T00:00:00.000000"), patient("b")]
    m = models(spark, pats, [condition("c", "a", "E11"), condition("c", "a", "E11")])
    ids = [r.patient_id for r in m.patient_spine.collect()]
    assert sorted(ids) == ["a", "b"]
    spine_a = [r for r in m.patient_spine.collect() if r.patient_id == "a"][0]
    assert spine_a.n_conditions_total == 1


def test_readmissions_match_brute_force_on_random_stays(spark):
    import random
    rng = random.Random(7)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for p in range(6):
        for i in range(rng.randint(0, 25)):
            # Made-up stays: several on one day, overlaps, missing ends and exact copies.
            start = base + dt.timedelta(days=rng.randint(0, 60), hours=rng.choice([0, 0, 5, 13]))
            end = None if rng.random() < 0.2 else start + dt.timedelta(hours=rng.randint(-3, 900))
            row = (f"e{p}-{i}", f"p{p}", "IMP", start, end, dt.datetime(2026, 1, 1))
            rows.append(row)
            if rng.random() < 0.15:
                rows.append(row)
    rows.append(("x", "p0", "EMER", base, base, dt.datetime(2026, 1, 1)))
    df = spark.createDataFrame(rows, "encounter_id string, patient_id string, class_code string, "
                                     "period_start timestamp_ntz, period_end timestamp_ntz, "
                                     "_ingested_at timestamp_ntz")
    got = {r.patient_id: (r.n_ip_stays, r.ip_30d_readmissions)
           for r in util.inpatient_readmissions(df, 30).collect()}

    want = {}
    for p in {r[1] for r in rows}:
        stays = sorted((r for r in rows if r[1] == p and r[2] == "IMP"),
                       key=lambda r: (r[3], r[0], r[4] is None, r[4] or base, r[5]))
        if not stays:
            continue
        n = sum(1 for k in range(1, len(stays)) if stays[k - 1][4] is not None
                and stays[k - 1][4] >= stays[k][3] - dt.timedelta(days=30))
        want[p] = (len(stays), n)
    assert got == want


def test_value_trend_takes_the_two_latest_distinct_final_readings(spark):
    # Made-up results: a re-ingested copy, a non-final row, a non-numeric value, a tie.
    made_up = [
        obs("o1", "p1", "4548-4", "2024-01-15") | {"value_quantity": "7.2"},
        obs("o1", "p1", "4548-4", "2024-01-15") | {"value_quantity": "7.2",
                                                   "_ingested_at": "2026-02-01T00:00:00"},
        obs("o2", "p1", "4548-4", "2024-06-01") | {"value_quantity": "6.5"},
        obs("o3", "p1", "4548-4", "2024-09-01", status="amended") | {"value_quantity": "9.9"},
        obs("o4", "p1", "4548-4", "2023-01-01") | {"value_quantity": "8.0"},
        obs("o5", "p1", "8480-6", "2024-02-01") | {"value_quantity": "<5.0"},
        obs("o6", "p1", "8480-6", "2024-03-01") | {"value_quantity": " 141 "},
        obs("o7", "p2", "4548-4", "2024-06-01") | {"value_quantity": "5.0"},
        obs("o8", "p2", "4548-4", "2024-06-01") | {"value_quantity": "6.0"},
        obs("o9", "p2", "1234-5", "2024-07-01") | {"value_quantity": "1.0"},
    ]
    m = models(spark, [patient("p1"), patient("p2")], observations=made_up)
    rows = {(r.patient_id, r.loinc_code): r
            for r in gaps.observation_value_trend(m.stage_observations).collect()}
    assert set(rows) == {("p1", "4548-4"), ("p1", "8480-6"), ("p2", "4548-4")}
    a1c = rows[("p1", "4548-4")]
    assert (a1c.condition_type, a1c.last_value, a1c.previous_value) == ("diabetes", 6.5, 7.2)
    assert a1c.last_at == dt.datetime(2024, 6, 1) and abs(a1c.value_change - (-0.7)) < 1e-9
    bp = rows[("p1", "8480-6")]
    assert bp.last_value == 141.0 and bp.previous_value is None and bp.value_change is None
    # Same time: the larger observation id is the later reading.
    tie = rows[("p2", "4548-4")]
    assert (tie.last_value, tie.previous_value) == (6.0, 5.0)
