import random

import numpy as np
from pyspark.sql import functions as F

from carepulse.operators import model as M


def training_rows(spark, n=400, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        days = rng.randint(30, 900)
        label = 1 if rng.random() < (0.8 if days < 200 else 0.15) else 0
        rows.append((f"p{i}", rng.choice(["diabetes", "hypertension"]), rng.randint(18, 90),
                     rng.randint(0, 6), rng.randint(0, 4), rng.randint(0, 2),
                     rng.randint(0, 700), days, rng.randint(0, 9), rng.randint(1, 7),
                     rng.choice(["male", "female", None]), rng.choice(["urban", "rural"]),
                     label))
    return spark.createDataFrame(rows, "patient_id string, condition_type string, age bigint, "
                                       "n_chronic_conditions bigint, n_ed_visits_12mo bigint, "
                                       "n_ip_visits_12mo bigint, days_since_last_encounter bigint,"
                                       " days_since_gap_obs bigint, n_active_medications bigint, "
                                       "n_unique_providers_12mo bigint, gender string, "
                                       "urban_rural_classification string, gap_closed_30d int")


def test_split_is_stratified_and_independent_of_partitioning(spark):
    df = training_rows(spark)
    a = M.stratified_split(df, 0.2, 42)
    b = M.stratified_split(df.repartition(7, "patient_id").orderBy(F.rand(5)), 0.2, 42)
    key = lambda d: sorted((r.patient_id, r.is_test) for r in d.collect())
    assert key(a) == key(b)
    for label, n in [(r[0], r[1]) for r in df.groupBy("gap_closed_30d").count().collect()]:
        t = a.where((F.col("gap_closed_30d") == label) & F.col("is_test")).count()
        assert int(0.2 * n) <= t <= -(-n // 5)
    folds = M.stratified_folds(df, 5, 42).groupBy("fold").count().collect()
    assert sorted(r["count"] for r in folds)[-1] - sorted(r["count"] for r in folds)[0] <= 2


def test_scaling_gives_zero_mean_unit_deviation(spark):
    df = training_rows(spark)
    pre = M.Preprocessor.fit(df)
    z = df.select(*pre.scaled(df))
    stats = z.agg(F.avg("z_age"), F.stddev_pop("z_age")).first()
    assert abs(stats[0]) < 1e-9 and abs(stats[1] - 1) < 1e-9
    enc = df.select(*pre.encoded()).first()
    assert len(enc.gender_onehot) == 2 and len(enc.urban_rural_onehot) == 2


def test_calibrated_model_is_sane_and_survives_save_and_load(spark, scratch):
    # Fewer trees than the production settings keep this test quick; the fit path is the same.
    settings = M.GBTSettings(max_iter=15, min_instances_per_node=5)
    df = training_rows(spark, 500)
    split = M.stratified_split(df, 0.2, 42)
    train = split.where(~F.col("is_test")).drop("is_test")
    test = split.where(F.col("is_test")).drop("is_test")
    model = M.fit_calibrated(train, 3, settings, 42)
    scored = model.predict(test).select("patient_id", "probability", "gap_closed_30d")
    rows = scored.collect()
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
    model.save(f"{scratch}/model")
    again = M.CalibratedModel.load(spark, f"{scratch}/model").predict(test).select(
        "patient_id", "probability")
    assert sorted(map(tuple, again.collect())) == sorted(
        (r.patient_id, r.probability) for r in rows)
    from carepulse.operators.evaluation import roc_auc
    auc = roc_auc(scored.withColumnRenamed("gap_closed_30d", "label"), "probability").first()
    assert auc.roc_auc > 0.6
    # Each calibration map is non-decreasing.
    for _, iso in model.members:
        b = list(iso.predictions)
        assert b == sorted(b)


def test_refit_with_the_same_seed_gives_the_same_probabilities(spark):
    settings = M.GBTSettings(max_iter=10, min_instances_per_node=5)
    df = training_rows(spark, 300, seed=3)
    test = df.limit(50)
    first = M.fit_gbt(df, settings)
    second = M.fit_gbt(df.repartition(3), settings)
    a = M.positive_probability(first[1], first[0].features(test), "p").select("patient_id", "p")
    b = M.positive_probability(second[1], second[0].features(test), "p").select(
        "patient_id", "p")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_both_ways_of_growing_trees_agree_and_leave_the_fold_out(spark, monkeypatch):
    from carepulse.operators import boosting
    rng = random.Random(2)
    rows = []
    for i in range(600):
        x, number = [float(rng.randint(0, 9)), rng.random(), 1.0], i % 2
        rows.append((number, i % 3, x, int((x[0] > 4) == (number == 0)), rng.getrandbits(62)))
    data = spark.createDataFrame(rows, "set int, fold int, features array<double>, label int, "
                                       "hash long").repartition(3, "hash")
    settings = boosting.GBTSettings(max_iter=6, max_depth=2, min_instances_per_node=5, step_size=0.5)
    small = boosting.fit_together(data, 3, settings)
    monkeypatch.setattr(boosting, "TASK_ROWS", 10)
    monkeypatch.setattr(boosting, "CHECKPOINT_TREES", 2)
    large = boosting.fit_together(data, 3, settings)
    x = np.array([r[2] for r in rows])
    for number in range(2):
        for fold in range(3):
            p = small[number][fold].probabilities(x)
            assert np.allclose(p, large[number][fold].probabilities(x))
            assert (((p > 0.5) == (x[:, 0] > 4)) == (number == 0)).mean() > 0.99
    # Other labels in a fold change all models but the one that leaves it out.
    changed = data.withColumn("label", F.when(F.col("fold") == 1, 1 - F.col("label"))
                              .otherwise(F.col("label")))
    again = boosting.fit_together(changed, 3, settings)
    same = [np.allclose(large[0][f].probabilities(x), again[0][f].probabilities(x)) for f in range(3)]
    assert same == [False, True, False]


def test_only_splits_reach_the_driver_and_partitions_make_no_difference(spark, monkeypatch):
    import pickle

    from pyspark import RDD

    from carepulse.operators import boosting
    rng = random.Random(4)
    rows = [(i % 2, i % 3, [rng.random(), rng.random(), rng.random()], int(rng.random() < 0.4),
             rng.getrandbits(62)) for i in range(900)]
    data = spark.createDataFrame(rows, "set int, fold int, features array<double>, label int, "
                                       "hash long")
    sizes, collect = [], RDD.collect

    def measured(rdd):
        found = collect(rdd)
        sizes.append(len(pickle.dumps(found)))
        return found

    monkeypatch.setattr(boosting, "TASK_ROWS", 10)
    monkeypatch.setattr(RDD, "collect", measured)
    settings = boosting.GBTSettings(max_iter=5, max_depth=2, min_instances_per_node=5)
    whole, divided = (boosting.fit_together(data.repartition(n, "hash"), 3, settings) for n in (1, 6))
    assert sizes and max(sizes) < 10_000
    for one, other in zip(sum(whole, []), sum(divided, [])):
        assert np.array_equal(one.features, other.features)
        assert np.array_equal(one.thresholds, other.thresholds)
        assert np.array_equal(one.values, other.values)


def boosting_rows(spark, n=900):
    rng = random.Random(6)
    rows = [(i % 2, i % 3, [rng.random(), rng.random()], int(rng.random() < 0.4), rng.getrandbits(62))
            for i in range(n)]
    return spark.createDataFrame(rows, "set int, fold int, features array<double>, label int, "
                                       "hash long")


def test_a_few_hundred_thousand_rows_keep_several_cores_busy_at_no_more_tasks_than_cores(
        spark, monkeypatch):
    from pyspark import RDD

    from carepulse.operators import boosting
    assert M.sized(training_rows(spark, 20), 300_000).rdd.getNumPartitions() >= 8
    sizes, persist = [], RDD.persist

    def measured(rdd, *args):
        sizes.append(rdd.getNumPartitions())
        return persist(rdd, *args)

    monkeypatch.setattr(boosting, "TASK_ROWS", 10)
    monkeypatch.setattr(RDD, "persist", measured)
    settings = boosting.GBTSettings(max_iter=2, max_depth=2, min_instances_per_node=5)
    boosting.fit_together(boosting_rows(spark).repartition(40, "hash"), 3, settings)
    assert len(sizes) > 2 and max(sizes[1:]) <= spark.sparkContext.defaultParallelism


def test_fitting_leaves_rows_cached_that_the_caller_keeps(spark):
    from carepulse.operators import boosting
    settings = boosting.GBTSettings(max_iter=2, max_depth=2, min_instances_per_node=5)
    rows = boosting_rows(spark)
    boosting.fit_together(rows, 3, settings)
    assert not rows.storageLevel.useMemory
    rows.persist()
    boosting.fit_together(rows, 3, settings)
    assert rows.storageLevel.useMemory
    rows.unpersist()


def test_boosted_model_beats_chance_on_held_out_rows(spark, data_dir):
    from carepulse.operators.evaluation import roc_auc
    from carepulse.plans import jobs
    scored = jobs.fit_gbt(spark, f"{data_dir}/sf0.1")
    rows = scored.collect()
    assert rows and all(0.0 <= r.probability <= 1.0 for r in rows)
    auc = roc_auc(scored.withColumnRenamed("gap_closed_30d", "label"), "probability").first()
    assert auc.roc_auc > 0.5


def test_feature_csv_round_trip_keeps_rows_and_types(spark, scratch):
    from carepulse import schemas
    from carepulse.sources.tables import read_features_csv
    df = spark.createDataFrame(training_rows(spark, 60).collect() + [
        ("p-odd", "diabetes", None, 0, 0, 0, 0, 5, 0, 0, None, None, 1)],
        schemas.TRAINING_FEATURES)
    df.write.option("header", True).csv(f"{scratch}/features")
    back = read_features_csv(spark, f"{scratch}/features")
    assert back.schema == schemas.TRAINING_FEATURES
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_cross_validation_summary_is_consistent(spark):
    from carepulse.plans import training
    settings = M.GBTSettings(max_iter=8, min_instances_per_node=5)
    row = training.cross_validate_auc(training_rows(spark, 400, seed=5), 5, settings, 42).first()
    assert row.n_folds == 5
    assert 0.0 <= row.auc_min <= row.auc_mean <= row.auc_max <= 1.0
    assert 0.0 <= row.auc_std <= row.auc_max - row.auc_min
    assert row.auc_mean > 0.6


def test_training_job_saves_a_model_that_scores_the_same_after_loading(spark, scratch):
    from carepulse.plans import training
    settings = M.GBTSettings(max_iter=8, min_instances_per_node=5)
    rows = training_rows(spark, 400, seed=9)
    metrics = training.train_gap_model(rows, f"{scratch}/model", f"{scratch}/metrics", 0.65, 42,
                                       settings, folds=3).first()
    assert metrics.n_train + metrics.n_test == 400
    assert metrics.threshold == 0.65 and 0.0 <= metrics.prevalence <= 1.0
    assert metrics.roc_auc > 0.6 and metrics.cv_auc_mean > 0.6
    saved = spark.read.json(f"{scratch}/metrics").first()
    assert saved.n_train == metrics.n_train and saved.roc_auc == metrics.roc_auc
    model = M.CalibratedModel.load(spark, f"{scratch}/model")
    test = M.stratified_split(rows, 0.2, 42).where("is_test").drop("is_test")
    first = model.predict(test).select("patient_id", "probability").collect()
    again = M.CalibratedModel.load(spark, f"{scratch}/model").predict(test).select(
        "patient_id", "probability").collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
