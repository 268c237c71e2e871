"""Toxicity: class-conditional Kneser-Ney models over characters, trained from labelled documents.

One model predicts the next character of toxic documents, the other that of ordinary ones. Both
discount their own counts and give what that frees to the same lower orders, which count in how
many contexts a sequence occurs in either class. An expression that neither class has seen often
therefore weighs nothing, while an inflected insult still counts by its stem.

A passage is compared by the mean difference of its log-likelihoods, and a document by its most
toxic passage: an insult weighs the same in a short text and in a long one. Documents kept out of
the counts turn that difference into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.common import checkpointed, read, texts
from carepulse.llm.word_hashes import mix, runs

#: Characters of a counted sequence: the last one is predicted from those before it.
ORDER = 5
DISCOUNT = 0.75
#: Characters of a passage.
PASSAGE = 12
#: One labelled document in so many is kept out of the counts, to calibrate the score.
CALIBRATION = 8
TOXIC_FROM = 0.7
#: The model has this many places of 10 bytes at most, so it is broadcast whatever the corpus.
TABLE_BITS = 22
#: Characters counted at once; each run sends its distinct sequences only.
COUNT_CHARS = 1 << 22
#: Up to this many labels are broadcast; beyond it Spark plans the join by size.
BROADCAST_LABELS = 1_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Model:
    """Log-likelihood differences by hash of a sequence, and the logistic map to a score.

    Only places in use are kept, so a small corpus makes a small model.
    """

    places: np.ndarray
    marks: np.ndarray
    differences: np.ndarray
    intercept: float = 0.0
    slope: float = 0.0

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Mark and difference of every place."""
        marks, differences = np.zeros(1 << TABLE_BITS, np.uint16), np.zeros(1 << TABLE_BITS, "f4")
        marks[self.places], differences[self.places] = self.marks, self.differences
        return marks, differences


def _codes(values: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the texts in lower case, one after another, and where each text starts.

    White space counts as one space, also around a text; ORDER - 1 spaces come before each.
    """
    padded = [" " * (ORDER - 1) + " ".join(v.replace("\0", " ").lower().split()) + " "
              for v in values]
    starts = np.cumsum([0] + [len(p) for p in padded])
    return np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32), starts


def _hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` codes that starts one of ORDER codes."""
    total = np.full(len(codes) - ORDER + 1, width, np.uint64)
    for i in range(width):
        total = (total ^ codes[i:i + len(total)]) * _FACTOR
        total ^= total >> np.uint64(32)
    return mix(total)


def _inside(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which sequences lie within one text."""
    inside = np.ones(len(codes) - ORDER + 1, bool)
    for i in range(1, ORDER):
        inside[starts[1:-1] - i] = False
    return inside


def _sequence_counts(labelled: DataFrame) -> DataFrame:
    """Occurrences of every sequence in toxic and in ordinary documents: gram, toxic, ordinary."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for label, own in rows.groupby("toxic")["text"]:
                values = own.tolist()
                for part in runs(values, COUNT_CHARS):
                    codes, starts = _codes(values[part])
                    places = np.flatnonzero(_inside(codes, starts))
                    _, first, n = np.unique(_hashes(codes, ORDER)[places], return_index=True,
                                            return_counts=True)
                    grams = codes[places[first][:, None] + np.arange(ORDER)]
                    yield pd.DataFrame({"gram": grams.view(f"U{ORDER}")[:, 0].astype(object),
                                        "toxic": n * label, "ordinary": n * (1 - label)})

    return (labelled.mapInPandas(count, "gram string, toxic long, ordinary long")
            .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))


def _shared_probabilities(grams: DataFrame) -> DataFrame:
    """The lower orders of both models: gram of ORDER - 1 characters, and the probability of its
    last character after the others, from the numbers of different characters before it."""
    levels = [grams.select("gram")]
    for _ in range(ORDER - 1):
        levels.append(levels[-1].groupBy(F.expr("substring(gram, 2)").alias("gram"))
                      .agg(F.count("*").alias("n")))
    lower = None
    for level in reversed(levels[1:]):
        context = Window.partitionBy(F.expr("left(gram, length(gram) - 1)"))
        level = level.select("gram", "n", F.sum("n").over(context).alias("total"),
                             F.count("*").over(context).alias("kinds"))
        if lower is None:
            below = 1 / F.col("kinds")
        else:
            lower = lower.withColumnsRenamed({"gram": "_gram", "p": "_p"})
            level = level.join(lower, F.expr("substring(gram, 2)") == F.col("_gram"))
            below = F.col("_p")
        lower = level.select("gram", ((F.col("n") - DISCOUNT + DISCOUNT * F.col("kinds") * below)
                                      / F.col("total")).alias("p"))
    return lower


def _differences(grams: DataFrame) -> DataFrame:
    """gram, n and difference: how much likelier its last character is in toxic documents.

    A row with a context alone (ORDER - 1 characters) holds for all characters that were never
    seen after it: the shared probability cancels there.
    """
    context = F.expr(f"left(gram, {ORDER - 1})")
    shared = _shared_probabilities(grams).withColumnRenamed("gram", "_gram")
    per = Window.partitionBy(context)
    found = grams.join(shared, F.expr("substring(gram, 2)") == F.col("_gram"))
    logs = {}
    for label in ("toxic", "ordinary"):
        total = F.sum(label).over(per)
        freed = F.sum(F.least(F.col(label), F.lit(DISCOUNT))).over(per)
        found = found.withColumn(f"_{label}", F.when(total > 0, freed / total).otherwise(1.0))
        own = F.when(F.col(f"_{label}_total") > 0, F.greatest(
            F.col(label) - DISCOUNT, F.lit(0.0)) / F.col(f"_{label}_total")).otherwise(0.0)
        found = found.withColumn(f"_{label}_total", total)
        logs[label] = F.log(own + F.col(f"_{label}") * F.col("p"))
    n = F.col("toxic") + F.col("ordinary")
    seen = found.select("gram", n.alias("n"), (logs["toxic"] - logs["ordinary"])
                        .alias("difference"))
    unseen = found.groupBy(context.alias("gram")).agg(
        F.sum(n).alias("n"), F.first(F.log(F.col("_toxic") / F.col("_ordinary")))
        .alias("difference"))
    return seen.union(unseen)


def _hashed(differences: DataFrame) -> Model:
    """The differences by place. Of sequences that share a place, the most frequent stays."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for width in (ORDER, ORDER - 1):
                own = rows[rows["gram"].str.len() == width]
                if len(own):
                    grams = own["gram"].str.ljust(ORDER)
                    codes = np.frombuffer("".join(grams).encode("utf-32-le", "surrogatepass"),
                                          np.uint32)
                    hashes = _hashes(codes, width)[::ORDER]
                    yield pd.DataFrame({
                        "place": (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int32),
                        "mark": (hashes & np.uint64(0xFFFF)).astype(np.int32),
                        "difference": own["difference"].to_numpy(np.float32),
                        "n": own["n"].to_numpy()})

    rows = differences.mapInPandas(place, "place int, mark int, difference float, n long")
    best = rows.groupBy("place").agg(F.max(F.struct("n", "mark", "difference")).alias("best"))
    found = best.select("place", "best.mark", "best.difference").toArrow()
    return Model(found["place"].to_numpy(), found["mark"].to_numpy().astype(np.uint16),
                 found["difference"].to_numpy())


def passage_differences(values: list[str], marks: np.ndarray, differences: np.ndarray
                        ) -> np.ndarray:
    """The largest mean difference over the passages of each text, by a model's tables."""
    out = np.zeros(len(values))
    for part in runs(values):
        codes, starts = _codes(values[part])
        found = np.zeros(len(codes) - ORDER + 1, np.float32)
        for width in (ORDER - 1, ORDER):
            hashes = _hashes(codes, width)
            places = (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
            hit = marks[places] == (hashes & np.uint64(0xFFFF)).astype(np.uint16)
            found = np.where(hit, differences[places], found)
        found[~_inside(codes, starts)] = 0
        sums = np.cumsum(np.concatenate([np.zeros(1), found, np.zeros(PASSAGE)]))
        means = (sums[PASSAGE:] - sums[:-PASSAGE]) / PASSAGE
        first, last = starts[:-1], starts[1:] - ORDER + 1
        bounds = np.stack([first, np.maximum(last - PASSAGE, first) + 1], axis=1).ravel()
        best = np.maximum.reduceat(means, bounds)[::2]
        out[part] = np.where(last - first < PASSAGE, (sums[last] - sums[first]) / PASSAGE, best)
    return out


def _fit_logistic(x: np.ndarray, positive: np.ndarray, total: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve through shares of positives, lightly regularised."""
    weights, features = np.zeros(2), np.stack([np.ones(len(x)), x], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        gradient = features.T @ (positive - total * p) - 0.01 * weights
        curvature = (features * (total * p * (1 - p))[:, None]).T @ features + 0.01 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        weights = weights + step / max(1.0, np.abs(step).max() / 5)
    return float(weights[0]), max(float(weights[1]), 0.0)


def train(documents: DataFrame, labels: DataFrame) -> Model:
    """The model of all documents with a ``toxic`` label of 0 or 1.

    A document with several labels counts as toxic if one says so. Without labels, every text
    scores the same.
    """
    marked = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy(F.col("doc_id").alias("_id")).agg(F.max("toxic").cast("long").alias("toxic")))
    marked = checkpointed(marked)
    if marked.count() <= BROADCAST_LABELS:
        marked = F.broadcast(marked)
    labelled = texts(documents).join(marked, F.col("doc_id") == F.col("_id"))
    aside = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION)) == 0
    grams = checkpointed(_sequence_counts(labelled.where(~aside).select("text", "toxic")))
    model = _hashed(_differences(grams))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = shared.value.tables()
        for rows in batches:
            x = passage_differences(rows["text"].tolist(), *tables)
            yield pd.DataFrame({"x": np.round(x, 2), "toxic": rows["toxic"]})

    found = (labelled.where(aside).select("text", "toxic")
             .mapInPandas(measure, "x double, toxic long").groupBy("x")
             .agg(F.sum("toxic").alias("positive"), F.count("*").alias("total")).toPandas())
    shared.destroy()
    curve = _fit_logistic(*(found[c].to_numpy(float) for c in ("x", "positive", "total")))
    return replace(model, intercept=curve[0], slope=curve[1])


def score(documents: DataFrame, model: Model, threshold: float = TOXIC_FROM) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from ``threshold`` on) of every document.

    A null text counts as empty, and an empty text scores as one without evidence.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, tables = shared.value, shared.value.tables()
        for rows in batches:
            x = passage_differences(rows["text"].tolist(), *tables)
            value = 1 / (1 + np.exp(-np.clip(own.intercept + own.slope * x, -700, 700)))
            yield pd.DataFrame({"doc_id": rows["doc_id"], "score": value,
                                "predicted": (value >= threshold).astype(np.int32)})

    return texts(documents).mapInPandas(judge, "doc_id long, score double, predicted int")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learnt from two thirds of the labelled ones."""
    documents = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train(documents.where(~held_out), read(spark, folder, "labels"))
    return score(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
