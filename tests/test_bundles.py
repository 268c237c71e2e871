import datetime as dt
import json

from pyspark.sql import functions as F

from carepulse import schemas
from carepulse.plans import ingest
from carepulse.sources import bundles as B
from carepulse.sources import flatten

RUN_TS = dt.datetime(2026, 7, 1, 6, 0)
RECEIVED = dt.datetime(2026, 6, 1, 12, 0)


def bundles_df(spark, items):
    rows = [(bid, pid, "test-exchange", RECEIVED, text) for bid, pid, text in items]
    return spark.createDataFrame(rows, schemas.FHIR_BUNDLES)


def bundle(*resources):
    return json.dumps({"resourceType": "Bundle", "entry": [{"resource": r} for r in resources]})


# Made-up resources for the tests.
PATIENT = {"resourceType": "Patient", "id": "p1", "name": [], "birthDate": "1968-04",
           "gender": "female", "address": [{"postalCode": "02139", "city": "Boston",
                                            "state": "MA"}]}
PATIENT2 = {"resourceType": "Patient", "id": "p2", "active": None,
            "name": [{"family": "Doe", "given": ["Jane", "Q"]}]}
CONDITION = {"resourceType": "Condition", "id": "c1", "subject": {"reference": "Patient/p1"},
             "code": {"coding": [{"system": "icd-10-cm", "code": "E11.9", "display": "T2D"}]},
             "clinicalStatus": {"coding": [{"code": "active"}]},
             "verificationStatus": {"coding": [{"code": "confirmed"}]},
             "onsetDateTime": "", "onsetPeriod": {"start": "2020-01-05"}}
OBSERVATION = {"resourceType": "Observation", "id": "o1", "status": "final",
               "subject": {"reference": "Patient/p1"},
               "code": {"coding": [{"system": "urn:local", "code": "X1"},
                                   {"system": "http://loinc.org", "code": "4548-4"}]},
               "effectiveDateTime": "2024-01-15", "valueQuantity": {"value": 7.25, "unit": "%"},
               "interpretation": [{"coding": [{"code": "H"}]}]}
MEDICATION = {"resourceType": "MedicationRequest", "id": "m1", "status": "active",
              "intent": "order",
              "medicationCodeableConcept": {"coding": [{"system": "urn:ndc", "code": "9"},
                                                       {"system": "urn:RxNorm", "code": "860975",
                                                        "display": ""}],
                                            "text": "Metformin 500 MG"},
              "dosageInstruction": []}
ENCOUNTER = {"resourceType": "Encounter", "id": "e1", "status": "finished",
             "class": {"code": "EMER", "display": "emergency"}, "type": [],
             "period": {"start": "2025-01-01T10:00:00"}}
OTHER = {"resourceType": "Practitioner", "id": "x1"}


def test_explode_split_and_counts(spark):
    df = bundles_df(spark, [
        ("b1", "p1", bundle(PATIENT, CONDITION, OBSERVATION, OBSERVATION, OTHER)),
        ("b2", "p2", bundle(PATIENT2, MEDICATION, ENCOUNTER)),
        ("b3", "p3", "<html><body>502 Bad Gateway</body></html>"),
        ("b4", "p4", bundle(PATIENT)[:-20]),
        ("b5", "p5", json.dumps({"resourceType": "Bundle", "entry": []})),
        ("b6", "p6", json.dumps({"resourceType": "Bundle"})),
        ("b7", "p7", "[1, 2]"),
    ])
    good, bad = B.split_bad_bundles(df)
    assert sorted(r.bundle_id for r in bad.collect()) == ["b3", "b4", "b7"]
    assert good.count() + bad.count() == df.count()
    rows = B.explode_bundles(df).collect()
    assert [(r.bundle_id, r.position, r.resource_type) for r in rows if r.bundle_id == "b1"] == [
        ("b1", 0, "Patient"), ("b1", 1, "Condition"), ("b1", 2, "Observation"),
        ("b1", 3, "Observation")]
    status = {r.bundle_id: r for r in ingest.ingest_status(B.open_bundles(df)).collect()}
    assert status["b1"].n_observation == 2 and status["b1"].status == "loaded"
    assert status["b3"].status == "rejected" and status["b3"].n_patient == 0
    assert status["b5"].n_patient == 0 and status["b6"].status == "loaded"
    counts = {(r.bundle_id, r.resource_type): r.n
              for r in B.resource_counts(B.explode_bundles(df)).collect()}
    assert counts[("b1", "Observation")] == 2 and counts[(None, "Patient")] == 2


def test_flatteners_follow_the_field_rules(spark):
    res = B.explode_bundles(bundles_df(spark, [
        ("b1", "p1", bundle(PATIENT, PATIENT2, CONDITION, OBSERVATION, MEDICATION, ENCOUNTER))]))
    p = {r.patient_id: r for r in flatten.flatten_patients(res, RUN_TS).collect()}
    assert p["p1"].family_name is None and p["p1"].given_name == "" and p["p1"].active is True
    assert p["p1"].postal_code == "02139" and p["p1"].birth_date == "1968-04"
    assert p["p2"].given_name == "Jane Q" and p["p2"].active is None
    assert p["p1"]._ingested_at == "2026-07-01T06:00:00.000000"
    assert json.loads(p["p1"]._raw) == PATIENT
    c = flatten.flatten_conditions(res, RUN_TS).first()
    assert c.onset_datetime == "2020-01-05" and c.patient_id == "p1" and c.code == "E11.9"
    o = flatten.flatten_observations(res, RUN_TS).first()
    assert o.loinc_code is None and o.value_quantity == "7.25" and o.interpretation == "H"
    m = flatten.flatten_medication_requests(res, RUN_TS).first()
    assert m.rxnorm_code == "860975" and m.medication_display == "Metformin 500 MG"
    assert m.dosage_text is None and m.patient_id == ""
    e = flatten.flatten_encounters(res, RUN_TS).first()
    assert e.type_code is None and e.class_code == "EMER" and e.period_end is None


def _to_resource(r):
    """A Condition resource holding exactly the values of one raw row (test helper)."""
    out = {"resourceType": "Condition", "id": r["condition_id"],
           "code": {"coding": [{"system": r["code_system"], "code": r["code"],
                                "display": r["display"]}]},
           "clinicalStatus": {"coding": [{"code": r["clinical_status"]}]},
           "verificationStatus": {"coding": [{"code": r["verification_status"]}]},
           "onsetDateTime": r["onset_datetime"], "recordedDate": r["recorded_date"]}
    if r["patient_id"]:
        out["subject"] = {"reference": "Patient/" + r["patient_id"]}
    return out


def test_raw_rows_survive_a_round_trip_through_bundles(spark, data_dir):
    cols = ["condition_id", "patient_id", "clinical_status", "verification_status",
            "code_system", "code", "display", "onset_datetime", "recorded_date"]
    src = (spark.read.parquet(f"{data_dir}/sf0.01/conditions.parquet").select(*cols)
           .where(F.col("onset_datetime").isNull() | (F.col("onset_datetime") != "")))
    rows = [r.asDict() for r in src.collect()]
    per_patient = {}
    for r in rows:
        per_patient.setdefault(r["patient_id"], []).append(_to_resource(r))
    df = bundles_df(spark, [(f"b{i}", pid, bundle(*res))
                            for i, (pid, res) in enumerate(per_patient.items())])
    back = flatten.flatten_conditions(B.explode_bundles(df), RUN_TS).select(*cols)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(
        (tuple(r[c] for c in cols) for r in rows), key=str)


def test_scope_by_patient_type_and_date(spark):
    df = bundles_df(spark, [("b1", "p1", bundle(PATIENT, CONDITION, OBSERVATION, PATIENT2))])
    requested = spark.createDataFrame([(" p1 ",), ("p1",), ("",), ("P2",), (None,)],
                                      "patient_id string")
    got = B.scope_resources(B.explode_bundles(df), requested,
                            ("Patient", "Condition", "Observation"),
                            dt.date(2020, 1, 1), dt.date(2020, 12, 31)).collect()
    assert sorted(r.resource_type for r in got) == ["Condition", "Patient"]


def test_export_writes_each_resource_once_as_its_json_line(spark, scratch):
    df = bundles_df(spark, [("b1", "p1", bundle(PATIENT, CONDITION, OBSERVATION, CONDITION)),
                            ("b2", "p2", bundle(PATIENT2, MEDICATION, OTHER)),
                            ("b3", "px", "<html>503</html>")])
    resources = B.explode_bundles(df)
    counts = {r.resource_type: r.n_written
              for r in ingest.export_resources_json(resources, f"{scratch}/export").collect()}
    assert counts == {"Patient": 2, "Condition": 2, "Observation": 1, "MedicationRequest": 1}
    back = spark.read.text(f"{scratch}/export").select("resource_type", F.col("value"))
    want = resources.select("resource_type", F.col("resource").alias("value"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, want.collect()))
    assert all(json.loads(r.value)["resourceType"] == r.resource_type for r in back.collect())


def test_requested_load_equals_scope_then_flatten(spark, scratch):
    df = bundles_df(spark, [("b1", "p1", bundle(PATIENT, CONDITION, OBSERVATION, ENCOUNTER)),
                            ("b2", "p2", bundle(PATIENT2, MEDICATION)),
                            ("b3", "px", "{truncated")])
    requested = spark.createDataFrame([(" P1",), ("p1",), ("unknown",)], "patient_id string")
    types = ("Patient", "Condition", "Observation", "MedicationRequest")
    dry = ingest.ingest_requested_patients(df, requested, RUN_TS, f"{scratch}/dry/raw",
                                           f"{scratch}/dry/quarantine", types, None, None,
                                           dry_run=True).collect()
    loaded = ingest.ingest_requested_patients(df, requested, RUN_TS, f"{scratch}/raw",
                                              f"{scratch}/quarantine", types, None, None)
    got = {r.resource_type: (r.n_resources, r.appended) for r in loaded.collect()}
    assert got == {"Patient": (1, 1), "Condition": (1, 1), "Observation": (1, 1)}
    assert {r.resource_type: r.appended for r in dry} == {t: 0 for t in got}
    scoped = B.scope_resources(B.explode_bundles(df), requested, types, None, None)
    for table, rows in ingest.flatten_all(scoped, RUN_TS, got).items():
        back = spark.read.parquet(f"{scratch}/raw/{table}")
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
    assert [r.bundle_id for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == ["b3"]


def test_unreadable_text_gives_no_resources(spark):
    # Made-up damaged deliveries: an array, HTML, truncated JSON, a bare string, no entry.
    texts = ['[' + bundle(PATIENT) + ']', "<html>503</html>", bundle(PATIENT, CONDITION)[:-9],
             '"text"', "{}", '{"entry": {"resource": {"resourceType": "Patient"}}}', "",
             bundle(PATIENT) + " trailing"]
    df = bundles_df(spark, [(f"b{i}", "p1", t) for i, t in enumerate(texts)])
    got = [(r.bundle_id, r.resource_type) for r in B.explode_bundles(df).collect()]
    assert got == []


def test_odd_entries_do_not_cost_the_others(spark):
    # Made-up entries of unexpected shapes between good ones.
    good = json.dumps({"resource": {"resourceType": "Patient", "id": "p1"}})
    texts = ['{"entry": [%s, "x", null, 7, [1], {"resource": null}, %s]}' % (good, good),
             '{"entry": [%s]}{"entry": [%s]}' % (good, good),
             '{"entry": [%s]},{"entry": [%s]}' % (good, good)]
    df = bundles_df(spark, [(f"b{i}", "p1", t) for i, t in enumerate(texts)])
    rows = B.explode_bundles(df).collect()
    assert [(r.bundle_id, r.position, r.resource_id) for r in rows] == [("b0", 0, "p1"),
                                                                        ("b0", 6, "p1")]
    readable, rejected = B.split_bad_bundles(df)
    assert [r.bundle_id for r in readable.collect()] == ["b0"] and rejected.count() == 2


def test_readable_bundles_are_one_object_and_nothing_else(spark):
    # Made-up deliveries, damaged in the ways landed bundles are.
    full = bundle(PATIENT, PATIENT2, CONDITION, OBSERVATION, OTHER, MEDICATION, ENCOUNTER)
    good = [full, "{}", '{"entry": null}', '{"entry": []}', ' {"a": "it\'s"}\n', '{"entry": 5}',
            '{"entry": {"resource": {"resourceType": "Patient"}}}', '{"a": 1, "a": {"b": [2]}}']
    bad = ['[' + bundle(PATIENT) + ']', "<html>503</html>", bundle(PATIENT, CONDITION)[:-9],
           '"text"', "123", "", None, "null", bundle(PATIENT) + " trailing",
           '{"entry":[]}]', '{"entry":[]}] trailing', '{"a":1}],[{"b":2}', "{'a':1}", '{"a":1},',
           '{"a":1}{"b":1}', '{"a":1},{"b":1}', '{"a":NaN}', "{a:1}"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "n int, bundle string")
    readable, rejected = B.split_bad_bundles(df)
    assert [r.bundle for r in readable.orderBy("n").collect()] == good
    assert [r.bundle for r in rejected.orderBy("n").collect()] == bad
    counts = B.open_bundles(df).select("n", *[c.alias(f"c{i}") for i, c in enumerate(
        B.type_counts(F.col("entries")))]).orderBy("n").collect()
    assert tuple(counts[0]) == (0, 2, 1, 1, 1, 1)
    assert all(tuple(c)[1:] == (0,) * 5 for c in counts[1:])


def test_each_bundle_is_parsed_once(spark):
    df = bundles_df(spark, [("b1", "p1", bundle(PATIENT))])
    for plan in (B.explode_bundles(df), B.split_bad_bundles(df)[1], B.open_bundles(df)):
        text = plan._jdf.queryExecution().optimizedPlan().toString()
        assert text.count(f"StructField({B.END}") == 1
