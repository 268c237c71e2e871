"""Reports on runs, loads, usage and provider worklists. All rows are made up for the tests."""

import datetime as dt
import json

import pytest

from carepulse import schemas
from carepulse.operators.closures import gap_closure_trend
from carepulse.operators.load_volume import row_count_anomalies
from carepulse.operators.prevalence import chronic_prevalence
from carepulse.operators.usage import customer_usage_report
from carepulse.operators.worklist import provider_gap_worklist
from carepulse.plans import catch_up
from carepulse.sources.bundles import consolidated_bundles
from carepulse.sources.tables import TableStore, load_code_set
from rows import raw, table


def test_closures_count_in_the_run_that_first_shows_them(spark):
    def logged(day, status, hour=6, patient="p"):
        return {"patient_id": patient, "condition_type": "diabetes", "gap_status": status,
                "run_date": dt.date(2026, 6, day), "logged_at": dt.datetime(2026, 6, day, hour)}
    log = table(spark, "gap_status_log", [
        logged(1, " Open "), logged(1, "closed", patient="q"),
        logged(2, "open", patient="q"), logged(2, None),            # p is left out of the run
        logged(3, "closed"), logged(3, "closed", patient="q"),      # both closed
        logged(4, "open"), logged(4, "closed", 7), logged(4, "OPEN", 7)])  # a tie is open
    got = {r.run_date.day: (r.open_gaps, r.closed_gaps) for r in gap_closure_trend(log).collect()}
    assert got == {1: (1, 0), 2: (1, 0), 3: (0, 2), 4: (1, 0)}


def test_row_counts_are_judged_by_the_seven_days_before(spark):
    # Seven equal counts, then one row more, then a silent day.
    per_day = [2, 2, 2, 2, 2, 2, 2, 3, 0]
    patients = [{"patient_id": "p", "given_name": "",
                 "_ingested_at": f"2026-01-{d + 1:02d}T08:00:00"}
                for d, n in enumerate(per_day) for _ in range(n)]
    tables = {"patients": raw(spark, "patients", patients),
              "conditions": raw(spark, "conditions", [
                  {"condition_id": "c", "patient_id": "p", "_ingested_at": "2026-01-09"},
                  {"condition_id": "c", "patient_id": "p", "_ingested_at": "soon"}])}
    rows = {(r.table_name, r.day and r.day.day): r for r in row_count_anomalies(tables).collect()}
    # Rows end on the 9th: the conditions table has every day as well.
    assert len(rows) == 2 * 9 + 1
    assert rows["patients", 7].expected_rows is None and rows["patients", 7].is_anomaly is None
    assert rows["patients", 8].expected_rows == 2 and rows["patients", 8].is_anomaly
    assert rows["patients", 9].n_rows == 0 and rows["patients", 9].is_anomaly
    assert rows["conditions", 8].is_anomaly is False and rows["conditions", 9].is_anomaly
    assert rows["conditions", None].n_rows == 1


def test_prevalence_with_a_code_set_from_csv(spark, scratch):
    path = f"{scratch}/codes.csv"
    with open(path, "w") as f:
        f.write("icd10_code,condition_name,condition_category\nE11,Diabetes,a\nI10,Pressure,b\n"
                "N18,Kidney,c\n")
    patients = spark.createDataFrame([("p",), ("q",), ("r",), ("s",)], "patient_id string")
    conditions = spark.createDataFrame(
        [("p", "E11.9", "resolved"), ("p", "E11", "active"), ("p", "I10", "resolved"),
         ("q", "E11.65", None), ("r", "e11", "active"), ("unknown", "I10", "active")],
        "patient_id string, icd10_code string, clinical_status string")
    codes = load_code_set(spark, path)
    got = {r.icd10_code: tuple(r)[3:] for r in chronic_prevalence(patients, conditions, codes)
           .collect()}
    assert got == {"E11": (2, 1, 1, 0.5), "I10": (1, 0, 1, 0.25), "N18": (0, 0, 0, 0.0)}
    empty = chronic_prevalence(patients.limit(0), conditions, codes).collect()
    assert {r.prevalence for r in empty} == {None}


def test_usage_takes_the_last_value_and_ignores_other_types(spark):
    def sent(event, properties, minute=0):
        return {"event": event, "properties": properties,
                "sent_at": dt.datetime(2026, 3, 5, 10, minute)}
    read = "patient_record_retrieved"
    events = [sent(read, json.dumps({"customer_id": "a", "patient_id": f"p{i % 7}",
                                     "latency_ms": i + 1}), i) for i in range(20)]
    events += [
        events[0],  # sent twice
        sent(read, '{"customer_id": "b", "customer_id": "a", "latency_ms": "900", '
                   '"other": {"k": 1, "k": 2}}'),
        sent("fhir_query_executed", '{"customer_id": "a", "cache_hit": true}'),
        sent("fhir_query_executed", '{"customer_id": "a", "cache_hit": "false"}'),
        sent("dashboard_viewed", '{"customer_id": null, "dashboard_type": "x", '
                                 '"patient_count": 1, "filter_applied": "y"}'),
        sent("page_view", '{"customer_id": "a"}')]
    rows = {r.customer_id: r for r in
            customer_usage_report(table(spark, "product_events", events)).collect()}
    assert tuple(rows["a"]) == ("a", dt.date(2026, 3, 1), 23, 23, 7, 2, 1.0, 19.0)
    assert tuple(rows[None]) == (None, dt.date(2026, 3, 1), 1, 0, 0, 0, None, None)


def test_worklist_ranks_across_its_sections(spark):
    as_of = dt.date(2026, 7, 1)
    gaps = spark.createDataFrame(
        [(f"p{i:02d}", "diabetes", i != 3, 400 + i % 3, "high") for i in range(40)],
        "patient_id string, condition_type string, gap_flag boolean, days_since_gap_obs bigint, "
        "risk_tier string")
    scores = table(spark, "gap_scores", [
        {"patient_id": f"p{i:02d}", "condition_type": "diabetes", "gap_risk_score": i % 10 / 11}
        for i in range(25)])
    team = [{"patient_id": f"p{i:02d}", "provider_id": "d", "assigned_on": dt.date(2026, 1, 1)}
            for i in range(0, 40, 2)]
    team += [team[0], {**team[1], "assigned_on": dt.date(2026, 2, 1)},
             {"patient_id": "p01", "provider_id": "d", "assigned_on": dt.date(2026, 1, 1),
              "ended_on": as_of},
             {"patient_id": "p05", "provider_id": "d", "assigned_on": dt.date(2026, 7, 2)}]
    got = provider_gap_worklist(gaps, scores, table(spark, "care_team", team), as_of).collect()
    assert len(got) == 39 and {r.patient_id for r in got if r.provider_id is None} == {
        f"p{i:02d}" for i in range(1, 40, 2)} - {"p03"}
    for provider in ("d", None):
        mine = sorted((r for r in got if r.provider_id == provider), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, len(mine) + 1))
        order = [(r.gap_risk_score is None, -(r.gap_risk_score or 0), -r.days_since_gap_obs,
                  r.patient_id) for r in mine]
        assert order == sorted(order)


def bundle(*resources):
    return json.dumps({"resourceType": "Bundle", "entry": [{"resource": r} for r in resources]})


def delivered(bundle_id, patient, day, text):
    return {"bundle_id": bundle_id, "patient_id": patient, "source": "x",
            "received_at": dt.datetime(2026, 6, day, 9), "bundle": text}


def test_consolidated_bundle_holds_each_resource_once(spark):
    old = {"resourceType": "Condition", "id": "c", "note": "old \"quoted\"", "n": 1.10}
    new = {**old, "note": "new"}
    nameless = {"resourceType": "Condition", "note": "no id"}
    rows = table(spark, "fhir_bundles", [
        delivered("b1", "p", 2, bundle(old, new, nameless, {"resourceType": "Patient", "id": "p"})),
        delivered("b0", "p", 1, bundle(old, nameless)),
        delivered("b2", "q", 1, "<html>")])
    (row,) = consolidated_bundles(rows).collect()
    assert (row.patient_id, row.n_delivered, row.n_resources) == ("p", 6, 4)
    assert row.resource_refs == ["Condition/c", "Patient/p"]
    made = json.loads(row.bundle)
    assert (made["resourceType"], made["type"], made["total"]) == ("Bundle", "collection", 4)
    kept = [e["resource"] for e in made["entry"]]
    assert new in kept and old not in kept and kept.count(nameless) == 2


def test_catching_up_resumes_after_a_failed_day_and_repeats_nothing(spark, scratch, monkeypatch):
    location, root = f"{scratch}/in", f"{scratch}/runs"
    patient = {"resourceType": "Patient", "id": "p"}

    def score(day, value, patient_id="p"):
        return {"patient_id": patient_id, "condition_type": "diabetes", "gap_risk_score": value,
                "high_risk_flag": 1, "scored_at": dt.datetime(2026, 6, day),
                "run_date": dt.date(2026, 6, day)}
    given = {
        "fhir_bundles": [delivered("a", "p", 1, bundle(patient)), delivered("x", "p", 2, "<html>"),
                         delivered("b", "p", 3, bundle(patient, {"resourceType": "Condition",
                                                                 "id": "c"})),
                         delivered("late", "p", 9, bundle(patient))],
        "score_batches": [score(2, 0.5), score(4, 0.7), score(4, 0.9, "q")]}
    for name in schemas.TABLES:
        rows = given.get(name, [])
        table(spark, name, rows).write.parquet(f"{location}/{name}.parquet")

    publish = catch_up.scores.publish_scores

    def fail_on_the_second(store, target, batches):
        if "2026-06-04" in store.root:
            raise OSError("lost")
        return publish(store, target, batches)
    monkeypatch.setattr(catch_up.scores, "publish_scores", fail_on_the_second)
    with pytest.raises(OSError):
        catch_up.catch_up_runs(spark, location, root)
    monkeypatch.setattr(catch_up.scores, "publish_scores", publish)

    expected = [(dt.date(2026, 6, 2), 1, 1, 1, 0, 1), (dt.date(2026, 6, 4), 1, 0, 3, 0, 2)]
    for _ in range(2):
        done = catch_up.catch_up_runs(spark, location, root)
        assert sorted(map(tuple, done.collect())) == expected
    last = catch_up.finished_runs(spark, root)[dt.date(2026, 6, 4)]
    published = TableStore(spark, f"{last}/tables").read("gap_scores").collect()
    assert {r.patient_id: r.gap_risk_score for r in published} == {"p": 0.7, "q": 0.9}
    # A bundle of the first day lands after that day's run, and a third day has scores.
    for name, row in (("fhir_bundles", delivered("c", "q", 1, bundle(patient))),
                      ("score_batches", score(6, 0.1))):
        table(spark, name, [row]).write.mode("append").parquet(f"{location}/{name}.parquet")
    expected.append((dt.date(2026, 6, 6), 1, 0, 4, 0, 2))
    assert sorted(map(tuple, catch_up.catch_up_runs(spark, location, root).collect())) == expected
