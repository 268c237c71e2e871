"""The daily chain over the smallest tables, with a quickly fitted model."""

import os

import pytest
from pyspark.sql import functions as F

from carepulse.operators import model as M
from carepulse.plans import jobs, training
from carepulse.plans.daily import daily_run
from carepulse.sources.tables import read_table


def quick_model(spark, folder, path):
    # Few trees keep the test short; the fit and save path is the production one.
    train = jobs.training_set(spark, folder)
    M.fit_calibrated(train, 2, M.GBTSettings(max_iter=5, min_instances_per_node=5), 42).save(path)


def test_daily_run_blocks_on_failed_checks_and_publishes_otherwise(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    model_path = f"{scratch}/model"
    quick_model(spark, folder, model_path)

    blocked = {r.step: r for r in daily_run(spark, folder, f"{scratch}/a",
                                            model_path=model_path).collect()}
    checks = blocked["run_data_tests"]
    if checks.status == "failed":
        assert blocked["score_gaps"].status == "blocked"
        assert "upsert_scores" not in blocked

    steps = daily_run(spark, folder, f"{scratch}/b", model_path=model_path,
                      block_on_failed_checks=False).collect()
    assert [s.step for s in steps] == ["stale_patients", "ingest", "build_all_models",
                                       "run_data_tests", "score_gaps", "upsert_scores",
                                       "care_gap_events"]
    by_step = {s.step: s for s in steps}
    assert by_step["stale_patients"].n_rows > 0 and by_step["score_gaps"].status == "ok"

    predictions = training.read_predictions(
        spark, f"{scratch}/b/predictions/predictions_2026-07-01")
    assert predictions.count() == by_step["score_gaps"].n_rows
    assert predictions.where((F.col("gap_risk_score") < 0) | (F.col("gap_risk_score") > 1)
                             ).count() == 0
    again = daily_run(spark, folder, f"{scratch}/b", model_path=model_path,
                      block_on_failed_checks=False).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, steps))
    # The published table keeps every old key and holds each new key once.
    old_keys = read_table(spark, folder, "gap_scores").select("patient_id", "condition_type")
    new_keys = predictions.select("patient_id", "condition_type")
    assert by_step["upsert_scores"].n_rows == old_keys.union(new_keys).distinct().count()


def test_a_load_that_broke_off_counts_for_nothing(spark, data_dir, scratch, monkeypatch):
    from carepulse.plans import daily
    folder, seen = f"{data_dir}/sf0.001", []
    load = daily.ingest.ingest_requested_patients

    def broken(*args):
        load(*args)
        raise OSError("lost")

    def count_rows(spark, location, store, params, raw):
        seen.append({name: table.count() for name, table in raw.items()})
        raise InterruptedError

    with monkeypatch.context() as during:
        during.setattr(daily.ingest, "ingest_requested_patients", broken)
        with pytest.raises(OSError):
            daily_run(spark, folder, f"{scratch}/a")
    monkeypatch.setattr(daily.build, "build_all_models", count_rows)
    for root in ("a", "b", "a"):  # after the failure, without one, and once more
        with pytest.raises(InterruptedError):
            daily_run(spark, folder, f"{scratch}/{root}")
    assert seen[0] == seen[1] == seen[2]
    assert seen[0]["patients"] > read_table(spark, folder, "patients").count()


def test_prediction_parts_are_in_score_order(spark, scratch):
    import datetime as dt
    rows = [(f"p{i}", "diabetes", (i * 37 % 101) / 101.0, i % 2 == 0, dt.datetime(2026, 7, 1))
            for i in range(300)]
    scores = spark.createDataFrame(rows, "patient_id string, condition_type string, "
                                         "gap_risk_score double, high_risk_flag boolean, "
                                         "scored_at timestamp_ntz").repartition(5)
    path = training.write_predictions(scores, scratch, dt.date(2026, 7, 1))
    parts = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    ordered = []
    for part in parts:
        with open(os.path.join(path, part)) as fh:
            lines = fh.read().splitlines()
        assert lines[0].startswith("patient_id,")
        ordered += [float(line.split(",")[2]) for line in lines[1:]]
    assert len(ordered) == 300 and ordered == sorted(ordered, reverse=True)
    assert training.read_predictions(spark, path).count() == 300
