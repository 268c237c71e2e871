import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from carepulse.operators import evaluation as ev
from carepulse.operators import scores


def scored(spark, rows):
    return spark.createDataFrame(rows, "gap_risk_score double, label int, high_risk_flag int")


def test_published_example(spark):
    df = scored(spark, [(0.9, 1, 1), (0.7, 0, 1), (0.6, 1, 0), (0.2, 0, 0)])
    assert ev.roc_auc(df).first().roc_auc == 0.75
    assert ev.average_precision(df).first().average_precision == 0.8333
    t = ev.threshold_metrics(df, F.col("high_risk_flag") == 1).first()
    assert (t.precision, t.recall, t.f1, t.n_test, t.prevalence) == (0.5, 0.5, 0.5, 4, 0.5)


def brute_auc(rows):
    pos = [s for s, y, _ in rows if y == 1]
    neg = [s for s, y, _ in rows if y != 1]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def brute_ap(rows):
    total = sum(1 for _, y, _ in rows if y == 1)
    ap, prev_recall = 0.0, 0.0
    for s in sorted({s for s, _, _ in rows}, reverse=True):
        called = [y for x, y, _ in rows if x >= s]
        tp = sum(1 for y in called if y == 1)
        recall = tp / total
        ap += (recall - prev_recall) * tp / len(called)
        prev_recall = recall
    return ap


def test_ranking_metrics_match_brute_force_with_ties(spark):
    rng = random.Random(7)
    rows = [(rng.choice([0.1, 0.2, 0.35, 0.5, 0.8, 0.95]), rng.randint(0, 1), 0)
            for _ in range(300)]
    df = scored(spark, rows)
    assert ev.roc_auc(df, places=12).first().roc_auc == round(brute_auc(rows), 12)
    assert abs(ev.average_precision(df, places=12).first().average_precision
               - brute_ap(rows)) < 1e-9


def test_empty_class_gives_null(spark):
    df = scored(spark, [(0.9, 1, 1), (0.7, 1, 1)])
    assert ev.roc_auc(df).first().roc_auc is None


def test_rank_outreach_matches_sort(spark):
    rng = random.Random(3)
    rows = [(f"p{i:03d}", rng.choice(["diabetes", "hypertension"]),
             rng.choice([0.1, 0.5, 0.9]), True, dt.datetime(2026, 6, 1)) for i in range(200)]
    df = spark.createDataFrame(rows, "patient_id string, condition_type string, "
                                     "gap_risk_score double, high_risk_flag boolean, "
                                     "scored_at timestamp_ntz")
    got = [(r.condition_type, r.rank, r.patient_id)
           for r in scores.rank_outreach(df, 10).collect()]
    want = []
    for ct in ("diabetes", "hypertension"):
        ranked = sorted((r for r in rows if r[1] == ct), key=lambda r: (-r[2], r[0]))[:10]
        want += [(ct, i + 1, r[0]) for i, r in enumerate(ranked)]
    assert sorted(got) == sorted(want)


def test_upsert_applies_runs_in_order_and_is_idempotent(spark):
    ts = dt.datetime(2026, 6, 1)
    target = spark.createDataFrame(
        [("a", "diabetes", 0.1, False, ts), ("b", "diabetes", 0.2, False, ts)],
        "patient_id string, condition_type string, gap_risk_score double, "
        "high_risk_flag boolean, scored_at timestamp_ntz")
    batch_rows = [("a", "diabetes", 0.7, 1, ts, dt.date(2026, 6, 28)),
                  ("a", "diabetes", 0.3, 0, ts, dt.date(2026, 6, 29)),
                  ("a", "diabetes", 0.3, 0, ts, dt.date(2026, 6, 29)),
                  ("c", "diabetes", 0.5, 0, ts, dt.date(2026, 6, 29)),
                  ("b", "diabetes", 0.9, 1, ts, dt.date(2026, 6, 30)),
                  ("b", "diabetes", 0.8, 1, ts, dt.date(2026, 6, 30))]
    batches = spark.createDataFrame(batch_rows, "patient_id string, condition_type string, "
                                                "gap_risk_score double, high_risk_flag int, "
                                                "scored_at timestamp_ntz, run_date date")
    once = scores.upsert_scores(target, batches)
    got = {r.patient_id: (r.gap_risk_score, r.high_risk_flag) for r in once.collect()}
    assert got == {"a": (0.3, False), "b": (0.2, False), "c": (0.5, False)}
    assert [r.patient_id for r in scores.rejected_updates(batches).collect()] == ["b"]
    twice = scores.upsert_scores(once, batches)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_scores_round_half_even_and_flag_from_the_unrounded_probability(spark):
    import datetime as dt
    from carepulse.plans import training

    class FixedModel:
        """Stands in for a fitted model: the probability is already a column."""

        def predict(self, df, out="probability"):
            return df.withColumnRenamed("given_p", out)

    rows = spark.createDataFrame(
        [("a", "diabetes", 0.03125), ("b", "diabetes", 0.09375), ("c", "hypertension", 0.64996),
         ("d", "hypertension", 0.65), ("e", "diabetes", 1.0)],
        "patient_id string, condition_type string, given_p double")
    run_ts = dt.datetime(2026, 7, 1, 6, 0)
    got = {r.patient_id: (r.gap_risk_score, r.high_risk_flag, r.scored_at)
           for r in training.score(FixedModel(), rows, run_ts, 0.65).collect()}
    assert got["a"][:2] == (0.0312, False) and got["b"][:2] == (0.0938, False)
    # 0.64996 publishes as 0.65 but is not flagged; the flag reads the unrounded value.
    assert got["c"][:2] == (0.65, False) and got["d"][:2] == (0.65, True)
    assert got["e"][:2] == (1.0, True) and {v[2] for v in got.values()} == {run_ts}


def test_run_changes_count_new_dropped_and_conflicting_keys(spark):
    import datetime as dt
    from carepulse import schemas
    from carepulse.operators.scores import score_run_changes
    at = dt.datetime(2026, 6, 1)
    d1, d2, d3 = dt.date(2026, 6, 1), dt.date(2026, 6, 2), dt.date(2026, 6, 3)
    rows = [
        ("a", "diabetes", 0.1234, 0, at, d1), ("a", "diabetes", 0.1234, 0, at, d1),  # loaded twice
        ("b", "diabetes", 0.7, 1, at, d1),
        ("a", "diabetes", 0.2, 0, at, d2), ("a", "diabetes", 0.3, 1, at, d2),  # conflicting
        ("c", "diabetes", 0.5, 0, at, d2), ("c", "hypertension", 0.9, 1, at, d2),
        ("c", "hypertension", 0.9, 1, at, d3),
    ]
    batches = spark.createDataFrame(rows, schemas.SCORE_BATCHES)
    got = {(r.run_date, r.condition_type): r for r in score_run_changes(batches).collect()}
    assert set(got) == {(d1, "diabetes"), (d2, "diabetes"), (d2, "hypertension"),
                        (d3, "diabetes"), (d3, "hypertension")}
    first = got[(d1, "diabetes")]
    assert (first.previous_run, first.n_keys, first.n_new, first.n_dropped) == (None, 2, None, None)
    assert (first.n_flagged, first.mean_score) == (1, 0.4117)
    second = got[(d2, "diabetes")]
    assert (second.n_keys, second.n_new, second.n_dropped, second.n_conflicting) == (2, 1, 1, 1)
    # Distinct (key, score) pairs: a 0.2, a 0.3 and c 0.5.
    assert second.n_flagged == 1 and second.mean_score == 0.3333
    gone = got[(d3, "diabetes")]
    assert (gone.n_keys, gone.n_new, gone.n_dropped, gone.mean_score) == (0, 0, 2, None)
    kept = got[(d3, "hypertension")]
    assert (kept.previous_run, kept.n_keys, kept.n_new, kept.n_dropped) == (d2, 1, 0, 0)
