"""The gap-closure model: features, split, preprocessing, boosted trees, calibration.

The model predicts the probability that an open care gap closes within 30
days. Rows stay on the executors; only fitted models, per-feature statistics
and category lists reach the driver.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.operators.boosting import BoostedTrees, GBTSettings, fit_together
from carepulse.operators.evaluation import latest_labels

KEYS = ("patient_id", "condition_type")
NUMERIC_FEATURES = ("age", "n_chronic_conditions", "n_ed_visits_12mo", "n_ip_visits_12mo",
                    "days_since_last_encounter", "days_since_gap_obs", "n_active_medications",
                    "n_unique_providers_12mo")
CATEGORICAL_FEATURES = (("gender", "gender_onehot"), ("condition_type", "condition_type_onehot"),
                        ("urban_rural_classification", "urban_rural_onehot"))
LABEL = "gap_closed_30d"
MIN_DAYS_SINCE_OBS = 30
#: Held-out probabilities are rounded to so many places before the step map is fitted.
CALIBRATION_PLACES = 4
MEMBER_SCHEMA = ("member int, start double, features array<array<int>>, thresholds "
                 "array<array<double>>, values array<array<double>>, bounds array<double>, "
                 "predictions array<double>")
#: A categorical feature with more distinct values than this is an error.
MAX_CATEGORIES = 200

TRAINING_COLUMNS = ("patient_id", "condition_type", "age", "n_chronic_conditions",
                    "n_ed_visits_12mo", "n_ip_visits_12mo", "days_since_last_encounter",
                    "days_since_gap_obs", "n_active_medications", "n_unique_providers_12mo",
                    "gender", "urban_rural_classification", LABEL)


def scoring_rows(gaps: DataFrame, encounter_summary: DataFrame) -> DataFrame:
    """Care gaps old enough to score (at least 30 days since the last result), as features.

    Provider counts default to the patient's distinct encounter types, else 0.
    """
    es = encounter_summary.select("patient_id", "n_unique_encounter_types")
    rows = gaps.where(F.col("days_since_gap_obs") >= MIN_DAYS_SINCE_OBS).join(
        es, "patient_id", "left")
    return rows.select(
        *KEYS, F.col("age_years").alias("age"), "n_chronic_conditions", "n_ed_visits_12mo",
        "n_ip_visits_12mo", "days_since_last_encounter", "days_since_gap_obs",
        "n_active_medications",
        F.coalesce("n_unique_encounter_types", F.lit(0)).cast("bigint").alias(
            "_default_providers"),
        "gender", "urban_rural_classification")


def training_set(gaps: DataFrame, encounter_summary: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled feature rows: one per care gap with a label and >= 30 days since the result."""
    chosen = latest_labels(labels).select(*KEYS, LABEL, "n_unique_providers_12mo")
    rows = scoring_rows(gaps, encounter_summary).join(chosen, list(KEYS))
    return rows.withColumn(
        "n_unique_providers_12mo",
        F.coalesce("n_unique_providers_12mo", "_default_providers").cast("bigint")
    ).select(*TRAINING_COLUMNS)


def features_for_scoring(gaps: DataFrame, encounter_summary: DataFrame) -> DataFrame:
    rows = scoring_rows(gaps, encounter_summary)
    return rows.withColumnRenamed("_default_providers", "n_unique_providers_12mo")


def hash_rank(df: DataFrame, group: str, seed: int, keys=KEYS, bits: int = 12) -> DataFrame:
    """Add ``_rank`` (1-based) and ``_n``: each row's position within its group by a seeded hash.

    Rows are ordered by ``xxhash64(seed, keys)``, so the order depends only
    on the seed and the keys, not on row order or partitioning. The hash is
    cut into 2**bits contiguous ranges by its top bits; ranks are computed
    inside each range and offset by the counts of the lower ranges. Hash
    ranges are equally full, so no task holds more than its share even when
    one group holds most rows.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    hashed = df.withColumn("_h", h).withColumn("_b", F.shiftright("_h", 64 - bits))
    sizes = hashed.groupBy(group, "_b").agg(F.count(F.lit(1)).alias("_c"))
    # At most 2**bits rows per group: cheap to order.
    lower = Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(group)
    offsets = sizes.select(group, "_b", F.coalesce(F.sum("_c").over(lower), F.lit(0)).alias("_o"),
                           F.sum("_c").over(whole).alias("_n"))
    inside = Window.partitionBy(group, "_b").orderBy("_h", *keys)
    ranked = hashed.join(F.broadcast(offsets), [group, "_b"]).withColumn(
        "_rank", F.col("_o") + F.row_number().over(inside))
    return ranked.drop("_h", "_b", "_o")


def stratified_split(df: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``is_test``: within each label, the first round(share * n) rows by a seeded hash."""
    ranked = hash_rank(df, LABEL, seed)
    take = F.floor(F.col("_n") * F.lit(test_share) + F.lit(0.5))
    return ranked.withColumn("is_test", F.col("_rank") <= take).drop("_rank", "_n")


def stratified_folds(df: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k-1: each label's rows dealt round-robin in seeded-hash order."""
    ranked = hash_rank(df, LABEL, seed + 1)
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_rank", "_n")


@dataclass
class Preprocessor:
    """Per-feature mean and population deviation, and learned categories, from training rows."""
    means: dict[str, float | None] = field(default_factory=dict)
    stds: dict[str, float | None] = field(default_factory=dict)
    categories: dict[str, list[str]] = field(default_factory=dict)

    @staticmethod
    def fit(train: DataFrame) -> "Preprocessor":
        # Mean and population deviation from exact integer sums (the features are counts):
        # the same doubles whatever the order in which rows are summed.
        wide = "decimal(38,0)"
        parts = []
        for c in NUMERIC_FEATURES:
            x = F.col(c).cast(wide)
            n = F.count(c).cast(wide)
            s, ss = F.sum(x), F.sum(x * x)
            parts.append((s.cast("double") / n.cast("double")).alias(f"m_{c}"))
            parts.append(F.sqrt((n * ss - s * s).cast("double") / (n * n).cast("double")).alias(
                f"s_{c}"))
        # The statistics and the category lists are four actions over the same rows: keep
        # the rows for the length of the fit rather than rebuild them from the raw tables.
        persist_here = not train.storageLevel.useMemory and not train.storageLevel.useDisk
        if persist_here:
            train = train.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            stats = train.agg(*parts).first()
            cats = {}
            for col, _ in CATEGORICAL_FEATURES:
                # The list is part of the fitted model, with one plan expression per value.
                values = (train.where(F.col(col).isNotNull()).select(col).distinct()
                          .orderBy(col).limit(MAX_CATEGORIES + 1).collect())
                if len(values) > MAX_CATEGORIES:
                    raise ValueError(f"{col} has more than {MAX_CATEGORIES} distinct values")
                cats[col] = [r[0] for r in values]
        finally:
            if persist_here:
                train.unpersist()
        return Preprocessor({c: stats[f"m_{c}"] for c in NUMERIC_FEATURES},
                            {c: stats[f"s_{c}"] for c in NUMERIC_FEATURES}, cats)

    def scaled(self, df: DataFrame) -> list:
        cols = []
        for c in NUMERIC_FEATURES:
            mean, sd = self.means.get(c), self.stds.get(c)
            if mean is None or sd is None or sd == 0:
                z = F.when(F.col(c).isNotNull(), F.lit(0.0))
            else:
                z = (F.col(c) - F.lit(float(mean))) / F.lit(float(sd))
            cols.append(z.alias(f"z_{c}"))
        return cols

    def encoded(self) -> list:
        cols = []
        for col, out in CATEGORICAL_FEATURES:
            items = [F.when(F.col(col) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0))
                     for v in self.categories.get(col, [])]
            arr = F.array(*items) if items else F.array().cast("array<double>")
            cols.append(arr.alias(out))
        return cols

    def features(self, df: DataFrame) -> DataFrame:
        """Add the model's features, an array; a NULL numeric value is imputed at the mean (0)."""
        z = [F.coalesce(c, F.lit(0.0)) for c in self.scaled(df)]
        return df.withColumn("features", F.concat(F.array(*z), *self.encoded()))

    def to_json(self) -> str:
        return json.dumps({"means": self.means, "stds": self.stds, "categories": self.categories})

    @staticmethod
    def from_json(text: str) -> "Preprocessor":
        d = json.loads(text)
        return Preprocessor(d["means"], d["stds"], d["categories"])


ROWS_PER_PARTITION = 32_768


def sized(df: DataFrame, n: int, keys=KEYS) -> DataFrame:
    """Lay ``n`` training rows out in about 32,768 rows per partition, by key.

    Tree fitting runs several small jobs per tree, so on small inputs the
    task count, not the data, sets the cost; a few hundred thousand rows
    already give every core work. The rows are hash-partitioned and sorted
    by key: the same rows give the same fit whatever order the upstream
    shuffles delivered them in.
    """
    return df.repartition(max(1, -(-n // ROWS_PER_PARTITION)), *keys).sortWithinPartitions(
        *keys)


def positive_probability(model: BoostedTrees, df: DataFrame, out: str) -> DataFrame:
    """Add ``out``: the model's probability of label 1."""
    return _with_probability(model.probabilities, df, out)


def _with_probability(score: Callable[[np.ndarray], np.ndarray], df: DataFrame, out: str
                      ) -> DataFrame:
    """``df`` with its ``features`` replaced by what ``score`` makes of them."""
    @F.pandas_udf("double")
    def probability(features: pd.Series) -> pd.Series:
        return pd.Series(score(np.stack(features.to_numpy())) if len(features) else [], dtype=float)

    return df.withColumn(out, probability("features")).drop("features")


def _fitting_rows(train: DataFrame, n: int, pre: Preprocessor, number: int, settings: GBTSettings,
                  fold: Column) -> DataFrame:
    return sized(pre.features(train).withColumn("fold", fold), n).select(
        F.lit(number).alias("set"), F.col("fold").cast("int").alias("fold"), "features",
        F.col(LABEL).cast("int").alias("label"),
        F.xxhash64(F.lit(settings.seed), *KEYS).alias("hash"))


def fit_gbt(train: DataFrame, settings: GBTSettings = GBTSettings()
            ) -> tuple[Preprocessor, BoostedTrees]:
    pre = Preprocessor.fit(train)
    rows = _fitting_rows(train, train.count(), pre, 0, settings, F.lit(-1))
    return pre, fit_together(rows, 1, settings)[0][0]


@dataclass
class StepMap:
    """A non-decreasing step function: ``predictions[i]`` holds from ``bounds[i]`` on."""
    bounds: np.ndarray
    predictions: np.ndarray

    @staticmethod
    def fit(bounds: np.ndarray, ones: np.ndarray, rows: np.ndarray) -> "StepMap":
        """Isotonic regression: neighbours in the wrong order are pooled until none is left."""
        pools: list[list[float]] = []
        for pool in zip(bounds.tolist(), ones.tolist(), rows.tolist()):
            pools.append(list(pool))
            while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
                _, more, n = pools.pop()
                pools[-1][1] += more
                pools[-1][2] += n
        return StepMap(np.array([p[0] for p in pools]), np.array([p[1] / p[2] for p in pools]))

    def __call__(self, p: np.ndarray) -> np.ndarray:
        return self.predictions[np.maximum(np.searchsorted(self.bounds, p, side="right") - 1, 0)]


@dataclass
class CalibratedModel:
    """Boosted models, each with a step map fitted on its held-out fold; predictions averaged."""
    pre: Preprocessor
    members: list[tuple[BoostedTrees, StepMap]]

    def predict(self, df: DataFrame, out: str = "probability") -> DataFrame:
        """Add ``out``: the mean over members of the calibrated member probability."""
        members = self.members

        def mean(x: np.ndarray) -> np.ndarray:
            return sum(steps(trees.probabilities(x)) for trees, steps in members) / len(members)

        return _with_probability(mean, self.pre.features(df), out)

    def save(self, path: str) -> None:
        """Write the members, then the metadata; a model is complete once ``meta`` exists."""
        spark = SparkSession.getActiveSession()
        rows = [(i, t.start, t.features.tolist(), t.thresholds.tolist(), t.values.tolist(),
                 m.bounds.tolist(), m.predictions.tolist()) for i, (t, m) in enumerate(self.members)]
        spark.createDataFrame(rows, MEMBER_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{path}/members")
        spark.createDataFrame([(self.pre.to_json(), len(self.members))],
                              "preprocessor string, n_members int").coalesce(1).write.mode(
            "overwrite").json(f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "CalibratedModel":
        meta = spark.read.json(f"{path}/meta").first()
        rows = spark.read.schema(MEMBER_SCHEMA).parquet(f"{path}/members").orderBy("member").collect()
        members = [(BoostedTrees(r["start"], np.array(r["features"]), np.array(r["thresholds"]),
                                 np.array(r["values"])),
                    StepMap(np.array(r["bounds"]), np.array(r["predictions"]))) for r in rows]
        return CalibratedModel(Preprocessor.from_json(meta["preprocessor"]), members)


def _held_out_counts(rows: DataFrame, fitted: list[list[BoostedTrees]]) -> pd.DataFrame:
    """Rows and labels of 1 by set, fold and the probability of the model that left the fold out."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (number, fold), own in batch.groupby(["set", "fold"]):
                p = fitted[number][fold].probabilities(np.stack(own["features"].to_numpy()))
                yield pd.DataFrame({"set": number, "fold": fold, "p": np.round(p, CALIBRATION_PLACES),
                                    "label": own["label"].to_numpy()})

    return (rows.mapInPandas(score, "set int, fold int, p double, label int")
            .groupBy("set", "fold", "p").agg(F.sum("label").alias("ones"), F.count("*").alias("n"))
            .toPandas().sort_values(["set", "fold", "p"]))


def fit_calibrated_sets(trains: list[DataFrame], folds: int = 5,
                        settings: GBTSettings = GBTSettings(), seed: int = 42
                        ) -> list[CalibratedModel]:
    """A calibrated model for each training set, all fitted together.

    Each has one boosted model per fold, fitted on the other folds, and a step map fitted on the
    fold itself. Features are scaled and encoded with statistics of the whole set.
    """
    pres = [Preprocessor.fit(train) for train in trains]
    # The rows are counted before they are dealt to folds, which would sort them once more.
    parts = [_fitting_rows(stratified_folds(train, folds, seed), train.count(), pre, i, settings,
                           F.col("fold"))
             for i, (train, pre) in enumerate(zip(trains, pres))]
    rows = reduce(DataFrame.union, parts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = fit_together(rows, folds, settings)
        counts = _held_out_counts(rows, fitted)
    finally:
        rows.unpersist()
    models = []
    for i, (pre, members) in enumerate(zip(pres, fitted)):
        own = counts[counts["set"] == i]
        maps = []
        for fold in range(folds):
            held = own[own["fold"] == fold]
            # A set of fewer rows than folds calibrates an empty fold by all of its rows.
            held = held if len(held) else own.assign(p=0.0).groupby("p", as_index=False).sum()
            maps.append(StepMap.fit(*(held[c].to_numpy(float) for c in ("p", "ones", "n"))))
        models.append(CalibratedModel(pre, list(zip(members, maps))))
    return models


def fit_calibrated(train: DataFrame, folds: int = 5, settings: GBTSettings = GBTSettings(),
                   seed: int = 42) -> CalibratedModel:
    """The calibrated model of one training set."""
    return fit_calibrated_sets([train], folds, settings, seed)[0]


def model_exists(spark: SparkSession, path: str) -> bool:
    """Whether a complete saved model lies at ``path``."""
    from carepulse.sources.tables import _FS
    return _FS(spark, path).exists(f"{path}/meta/_SUCCESS")
