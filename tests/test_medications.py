import datetime as dt

from carepulse.config import Params
from carepulse.operators import medications
from carepulse.plans.models import ClinicalModels
from rows import chronic_codes, raw

PARAMS = Params(as_of=dt.date(2025, 4, 6), run_ts=dt.datetime(2025, 4, 6, 6, 0))


def order(mid, pid, display, status="active", authored="2025-01-01", **kw):
    """A made-up medication order row for the tests."""
    row = {"medication_request_id": mid, "patient_id": pid, "status": status, "intent": "order",
           "medication_display": display, "authored_on": authored}
    row.update(kw)
    return row


def built(spark, patients, meds):
    tables = {"patients": raw(spark, "patients", patients),
              "medication_requests": raw(spark, "medication_requests", meds),
              "conditions": raw(spark, "conditions", []),
              "chronic_codes": chronic_codes(spark)}
    return ClinicalModels(spark, "unused", PARAMS, raw=tables)


def test_class_counts_take_distinct_active_orders(spark):
    meds = [
        order("m1", "p", "Metformin 500 MG"),
        order("m1", "p", "Metformin 500 MG", _ingested_at="2026-02-01T00:00:00"),  # a copy
        order("m2", "p", "Atorvastatin 20 MG", status="completed"),
        order("m3", "p", "Lisinopril / Hydrochlorothiazide"),
        order("m4", "p", None),
        order("m5", "p", "Atorvastatin 20 MG", status="stopped"),
        order("m5", "p", "Atorvastatin 20 MG", status="active",
              _ingested_at="2026-03-01T00:00:00"),
        order("m6", "q", "Tramadol", status="on-hold"),
    ]
    m = built(spark, [{"patient_id": "p", "given_name": ""}], meds)
    rows = {r.patient_id: r for r in
            medications.medication_class_summary(m.stage_medications).collect()}
    p = rows["p"]
    assert (p.n_active_orders, p.n_active_antidiabetic, p.n_active_antihypertensive,
            p.n_active_statin, p.n_active_other, p.n_active_opioid) == (4, 1, 1, 1, 1, 0)
    q = rows["q"]
    assert q.n_active_orders == 0 and q.n_active_opioid == 0


def test_beers_orders_of_older_patients(spark):
    patients = [{"patient_id": "old", "given_name": "", "birth_date": "1950-06-01"},
                {"patient_id": "young", "given_name": "", "birth_date": "1990-01-01"},
                {"patient_id": "edge", "given_name": "", "birth_date": "1960-12-31"},
                {"patient_id": "nobirth", "given_name": "", "birth_date": ""}]
    meds = [
        order("a", "old", "Zolpidem 10 MG", authored="2024-05-01"),
        order("a", "old", "Zolpidem 10 MG", authored="2024-06-01",
              _ingested_at="2026-02-01T00:00:00"),
        order("b", "old", "LORAZEPAM 1 MG", authored="2023-01-01"),
        order("c", "old", "Diazepam", status="completed"),
        order("d", "young", "Alprazolam"),
        order("e", "edge", "Diphenhydramine 25 MG", authored=None),
        order("f", "nobirth", "Amitriptyline"),
        order("g", "old", None),
    ]
    m = built(spark, patients, meds)
    rows = {r.patient_id: r for r in medications.beers_medications_elderly(
        m.stage_patients, m.stage_medications).collect()}
    # Age is the difference of calendar years, so 1960 is 65 in 2025.
    assert set(rows) == {"old", "edge"}
    assert rows["old"].n_beers_orders == 2
    assert rows["old"].last_authored_on == dt.date(2024, 6, 1)
    assert rows["edge"].age_years == 65 and rows["edge"].last_authored_on is None
