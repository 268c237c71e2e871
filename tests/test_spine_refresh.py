"""A refreshed spine equals a rebuilt one; all patients are made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import rows
from carepulse.config import DEFAULT
from carepulse.operators.spine import SPINE_COLUMNS
from carepulse.plans import jobs
from carepulse.plans.models import ClinicalModels
from carepulse.plans.spine_refresh import SOURCES, refreshed_spine, spine_changes


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_equals_a_full_rebuild(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    found = jobs.refresh_patient_spine(spark, folder)
    full = ClinicalModels(spark, folder).patient_spine_plan
    assert found.select(*SPINE_COLUMNS).exceptAll(full).count() == 0
    assert full.exceptAll(found.select(*SPINE_COLUMNS)).count() == 0
    kinds = {r.change for r in found.select("change").distinct().collect()}
    assert kinds <= {"new", "changed", "same"} and "same" in kinds


def test_two_days_of_loads(spark):
    """A new patient, a new encounter, one that leaves the window, and a patient left alone."""
    old, new = "2026-01-01T00:00:00.000000", "2026-01-02T09:00:00.000000"
    patient = {"family_name": "Doe", "birth_date": "1970-01-01", "_ingested_at": old}
    visit = {"status": "finished", "class_code": "EMER", "_ingested_at": old}
    tables = {
        "patients": [patient | {"patient_id": p} for p in ("a", "b", "c")]
        + [patient | {"patient_id": "d", "_ingested_at": new}],
        "conditions": [],
        "encounters": [
            visit | {"encounter_id": "1", "patient_id": "a", "period_start": "2025-12-01"},
            visit | {"encounter_id": "2", "patient_id": "a", "period_start": "2025-12-31",
                     "_ingested_at": new},
            visit | {"encounter_id": "3", "patient_id": "b", "period_start": "2025-01-01"}],
        "medication_requests": []}
    raw = {name: rows.raw(spark, name, tables[name]) for name in SOURCES}
    raw["chronic_codes"] = rows.chronic_codes(spark)
    loaded = F.col("_ingested_at") == new
    before, today = (DEFAULT.with_(as_of=dt.date(2026, 1, day)) for day in (1, 2))
    earlier = {n: t if n == "chronic_codes" else t.where(~loaded) for n, t in raw.items()}
    previous = ClinicalModels(spark, "", before, raw=earlier).patient_spine_plan
    spine = refreshed_spine(spark, "", previous, raw, loaded, before.as_of, today)
    found = {r.patient_id: r for r in spine_changes(spine, previous).collect()}
    assert {p: r.change for p, r in found.items()} == {
        "a": "changed", "b": "changed", "c": "same", "d": "new"}
    assert found["a"].changed_columns == ["n_encounters_total", "n_encounters_12mo",
                                          "n_ed_visits_12mo", "last_encounter_date"]
    assert found["b"].changed_columns == ["n_encounters_12mo", "n_ed_visits_12mo"]
    assert found["b"].days_since_last_encounter == 366
    assert spine.exceptAll(ClinicalModels(spark, "", today, raw=raw).patient_spine_plan).count() == 0
