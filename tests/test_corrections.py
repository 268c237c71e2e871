"""Layouts, repeated keys, conflicting scores and reruns, on small invented rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from carepulse.config import DEFAULT
from carepulse.operators import events, scores
from carepulse.operators.staging import stage_observations
from carepulse.plans import jobs
from carepulse.plans.checks import run_checks
from carepulse.plans.daily import daily_run
from carepulse.sources.tables import TableStore, read_table

RUN_TS = dt.datetime(2026, 7, 1, 6)


@pytest.mark.parametrize("job, table", [("ingest_bundles", "fhir_bundles"),
                                        ("validate_events", "product_events")])
def test_streams_read_tables_stored_as_folders(spark, data_dir, scratch, job, table):
    source = spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet")
    source.repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    assert os.path.isdir(f"{scratch}/{table}.parquet")
    for folder in (scratch, f"{data_dir}/sf0.001"):
        streamed = getattr(jobs, f"{job}_stream")(spark, folder)
        batch = getattr(jobs, job)(spark, folder).select(*streamed.columns)
        assert batch.count() > 0
        assert batch.exceptAll(streamed).count() == streamed.exceptAll(batch).count() == 0


def test_loads_keep_all_dates_by_default():
    assert DEFAULT.scope_from is None and DEFAULT.scope_to is None


def test_repeated_property_keys_keep_the_last_value(spark):
    df = spark.createDataFrame(
        [("document_consolidated", "d", '{"a": 1, "b": [2], "a": "x"}', RUN_TS)],
        "event string, distinct_id string, properties string, sent_at timestamp_ntz")
    row = events.enrich_events(df, RUN_TS).first()
    assert '"a":"x"' in row.properties and '"b":[2]' in row.properties
    assert events.log_missing_properties(df) == {"document_consolidated": 1}


def test_conflicting_scores_are_written_to_a_report(spark, scratch):
    row = "patient_id string, condition_type string, gap_risk_score double, "
    target = spark.createDataFrame([("p", "diabetes", 0.1, False, RUN_TS)],
                                   row + "high_risk_flag boolean, scored_at timestamp_ntz")
    day = dt.date(2026, 6, 30)
    batch = spark.createDataFrame(
        [("p", "diabetes", 0.2, 0, RUN_TS, day), ("p", "diabetes", 0.3, 0, RUN_TS, day),
         ("q", "diabetes", 0.9, 1, RUN_TS, day)],
        row + "high_risk_flag int, scored_at timestamp_ntz, run_date date")
    store = TableStore(spark, scratch)
    table = scores.publish_scores(store, target, batch)
    assert {r.patient_id: r.gap_risk_score for r in table.collect()} == {"p": 0.1, "q": 0.9}
    assert [r.patient_id for r in store.read("rejected_scores").collect()] == ["p"]


def test_only_plain_numbers_are_values(spark, data_dir):
    raw = read_table(spark, f"{data_dir}/sf0.001", "observations").limit(1)
    texts = {"98.6F": None, "5d": None, "NaN": None, " 7.5 ": 7.5, "-1e2": -100.0, "<5.0": None}
    rows = raw.drop("value_quantity", "status", "effective_datetime").crossJoin(
        spark.createDataFrame([(t,) for t in texts], "value_quantity string")).withColumn(
        "status", F.lit("final")).withColumn("effective_datetime", F.lit("2026-01-01")).withColumn(
        "value_unit", F.col("value_quantity"))
    got = {r.value_unit: r.value_quantity for r in stage_observations(rows).collect()}
    assert got == {t.strip(): v for t, v in texts.items()}


def test_a_check_that_cannot_run_does_not_stop_the_others(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    plans = jobs._plans(spark, folder, DEFAULT)
    names = ("stage_patients", "stage_conditions", "stage_observations", "care_gaps",
             "utilization", "population_health")
    models = {n: plans[n] for n in names}
    models["stage_patients"] = models["stage_patients"].drop("gender")
    rows = run_checks(models, read_table(spark, folder, "encounters"), scratch).collect()
    assert len(rows) == 33
    assert [r.check_id for r in rows if r.n_failures is None] == [
        "accepted_values:stage_patients.gender"]


def test_a_second_day_continues_from_the_first(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    first = {r.step: r.n_rows for r in daily_run(spark, folder, scratch).collect()}
    second = {r.step: r.n_rows for r in daily_run(
        spark, folder, scratch, DEFAULT.with_(run_ts=RUN_TS + dt.timedelta(days=1),
                                              as_of=dt.date(2026, 7, 2))).collect()}
    assert first["ingest"] > 0 and second["ingest"] == 0
