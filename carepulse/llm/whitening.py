"""Embedding whitening: principal components of quantised vectors, scaled to unit variance.

Rows with equal vectors are grouped first. The covariance is a weighted, centred matrix product over
the distinct vectors, whose weights are the group sizes or one. Each distinct vector is whitened once,
and the result is joined back to its rows. Only the mean and the covariance reach the driver; their
size depends on the number of dimensions alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.common import checkpointed, read

LEVELS = 256
COMPONENTS = 4
#: A vector with more than this part of all rows is split over several join keys.
SPLIT = 1000
#: Eigenvalues below this share of the largest one count as zero.
NO_VARIANCE = 1e-12


def _key(vector: str) -> Column:
    """A digest that stands for a vector in the join back to its rows."""
    return F.md5(F.array_join(vector, ","))


def quantised(embeddings: DataFrame, levels: int = LEVELS) -> DataFrame:
    """vec_id and x: the entries of each embedding times ``levels``, rounded down.

    Rows whose embedding is null or holds a null, NaN or infinite entry are left out.
    """
    def finite(c: Column) -> Column:
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))

    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("_e"))
    return rows.where(F.col("_e").isNotNull() & F.forall("_e", finite)).select(
        "vec_id", F.transform("_e", lambda c: F.floor(c * levels).cast("long")).alias("x"))


def _matrix(rows: pd.Series, dimensions: int) -> np.ndarray:
    """The vectors as rows of a matrix; a shorter vector ends in zeros."""
    if all(len(x) == dimensions for x in rows):
        return np.stack(rows.to_numpy())
    out = np.zeros((len(rows), dimensions), np.int64)
    for i, x in enumerate(rows):
        out[i, :len(x)] = x
    return out


def _summed(rows: DataFrame, matrix: Callable[[pd.DataFrame], np.ndarray], shape: tuple[int, int],
            kind: str = "double") -> np.ndarray:
    """The sum of the matrices that ``matrix`` makes of all batches of ``rows``.

    Every task adds up its own batches; the partial sums are then added by line of the matrix.
    """
    schema = f"line int, sums array<{kind}>"
    dtype = np.int64 if kind == "long" else np.float64

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            total += matrix(batch)
        yield pd.DataFrame({"line": np.arange(shape[0]),
                            "sums": pd.Series(list(total), dtype=object)})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, sums in zip(batch["line"], batch["sums"]):
                total[line] = total.get(line, 0) + sums
        if total:
            yield pd.DataFrame({"line": list(total), "sums": list(total.values())})

    out = np.zeros(shape, dtype)
    for row in rows.mapInPandas(partial, schema).repartition("line").mapInPandas(
            add, schema).collect():  # one row per line of the matrix
        out[row["line"]] = row["sums"]
    return out


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[Decimal | None]:
    """The squared distance of n * x from the sums for each row of ``x``: exact, or None if it has
    more than 38 digits."""
    if np.abs(x).max(initial=0) >= 1 << 24:
        x, sums = x.astype(object), sums.astype(object)
    total = sum(int(s) ** 2 for s in sums)
    exact = (n * n * int(square) - 2 * n * int(product) + total
             for square, product in zip((x * x).sum(axis=1), x @ sums))
    return [Decimal(d) if d < 10**38 else None for d in exact]


def whiten(vectors: DataFrame, components: int = COMPONENTS, weighted: bool = False) -> DataFrame:
    """Every row of ``vectors`` (vec_id, x) with its whitened vector.

    Returns vec_id, n (the total weight of the fit), deviation (the squared distance of n * x from
    the sum of all fitted vectors, exact; null beyond 38 digits), whitened and explained (arrays with one entry per
    component, by falling eigenvalue) and identity_error (the largest entry by which the covariance
    of the whitened vectors misses the identity). With ``weighted``, a vector is fitted as often as
    it occurs, otherwise once.

    Shorter vectors end in zeros. A component without variance has a null in ``whitened`` and no
    part in identity_error. Rows with a repeated or null id all stay.
    """
    weight = F.col("copies") if weighted else F.lit(1).cast("long")
    fit = checkpointed(vectors.groupBy("x").agg(F.count("*").alias("copies"))
                       .withColumn("weight", weight))
    rows, n, dimensions = fit.agg(*(F.coalesce(c, F.lit(0)) for c in (
        F.sum("copies"), F.sum("weight"), F.max(F.size("x"))))).first()

    def weights(batch: pd.DataFrame) -> np.ndarray:
        return batch["weight"].to_numpy()[:, None]

    sums = _summed(fit, lambda b: (_matrix(b["x"], dimensions) * weights(b)).sum(
        axis=0, keepdims=True), (1, dimensions), "long")[0]
    mean = sums / max(n, 1)

    def square(batch: pd.DataFrame, axes: np.ndarray) -> np.ndarray:
        centred = (_matrix(batch["x"], dimensions) - mean) @ axes
        return centred.T @ (centred * weights(batch))

    whole = np.eye(dimensions)
    covariance = _summed(fit, lambda b: square(b, whole), whole.shape) / max(n, 1)
    values, axes = np.linalg.eigh(covariance)
    values, axes = np.maximum(values[::-1][:components], 0), axes[:, ::-1][:, :components]
    used = int((values > NO_VARIANCE * values.max(initial=0)).sum())
    scaled = axes[:, :used] / np.sqrt(values[:used])
    error = _summed(fit, lambda b: square(b, scaled), (used, used)) / max(n, 1) - np.eye(used)
    trace = float(np.trace(covariance))
    explained = [float(v) / trace if trace else 0.0 for v in values]
    unused = [None] * (len(values) - used)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _matrix(batch["x"], dimensions)
            found = ((x - mean) @ scaled).tolist()
            yield pd.DataFrame({"key": batch["key"], "copies": batch["copies"],
                                "deviation": _deviations(x, n, sums),
                                "whitened": [[*w, *unused] for w in found]})

    distinct = fit.select(_key("x").alias("key"), "copies", "x").mapInPandas(
        project, "key string, copies long, deviation decimal(38,0), whitened array<double>")
    return _joined_back(vectors.select("vec_id", _key("x").alias("key")), distinct, rows).select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.lit(explained).cast("array<double>").alias("explained"),
        F.lit(float(np.abs(error).max(initial=0))).alias("identity_error"))


def _joined_back(vectors: DataFrame, distinct: DataFrame, rows: int) -> DataFrame:
    """``vectors`` joined to ``distinct`` on the key; the rows of a frequent key are split.

    Keys with over a thousandth of all rows get one part per thousandth. There are fewer than a
    thousand of them, so their list is broadcast.
    """
    parts = F.ceil(F.col("copies") * SPLIT / F.lit(max(rows, 1))).cast("int")
    distinct = checkpointed(distinct.withColumn("parts", parts))
    frequent = distinct.where("parts > 1").select(F.col("key").alias("_key"), "parts")
    split = vectors.join(F.broadcast(frequent), F.col("key") == F.col("_key"), "left").select(
        "vec_id", "key", F.pmod(F.xxhash64("vec_id"), F.coalesce("parts", F.lit(1))).alias("part"))
    every = distinct.select("key", "deviation", "whitened", F.explode(
        F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return split.join(every, ["key", "part"])


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per embedding and component, with the distinct vectors fitted once each."""
    found = whiten(quantised(read(spark, folder, "embeddings")))
    return found.select(
        "vec_id", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "own"), "n",
        F.col("deviation").try_cast("long").alias("deviation"), "identity_error").select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "own.whitened",
        "own.explained", "identity_error")
