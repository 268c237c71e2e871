"""Gradient-boosted trees for many overlapping training sets at once.

Calibration and cross-validation fit the same kind of model on different folds of the same rows. Here
all of those models grow together: one Spark job per tree level adds up the histograms of every model
and finds its best splits, so the number of jobs does not depend on the number of folds. The driver
sees the splits only. Sets of a few rows are not worth a job per level; each grows its trees by
the same steps within one task.

The rows stay on the executors as numpy blocks with the present margin of each model. They are the
state of a loop of over a thousand short jobs, so they are kept in an RDD, which needs no planning per
job. It is checkpointed regularly, and a lost executor's blocks are made again from there.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Values of a feature are told apart by this many ranges of about equal numbers of rows.
MAX_BINS = 32
CHECKPOINT_TREES = 25
#: If no set has more rows than this, each is fitted within one task.
TASK_ROWS = 20_000
#: A task takes up to so many blocks before there are more tasks than cores.
BLOCKS_PER_TASK = 64
#: Rows whose histograms are made at once, so that they stay in the processor's cache.
HISTOGRAM_ROWS = 32_768
#: Gradients are multiples of this where several tasks add them up. Such sums are exact up to 2**27
#: rows, so the order in which they arrive makes no difference.
UNIT = 2.0 ** -26
#: Rows that are scored at once.
SCORE_ROWS = 4096


@dataclass(frozen=True)
class GBTSettings:
    """Boosted-tree settings of the gap-closure model."""
    max_iter: int = 300
    max_depth: int = 4
    step_size: float = 0.05
    subsampling_rate: float = 0.8
    min_instances_per_node: int = 20
    seed: int = 42


@dataclass
class BoostedTrees:
    """One fitted model. Trees are complete: node i has the children 2i + 1 and 2i + 2."""
    start: float
    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        out = np.empty(len(x))
        trees = np.arange(len(self.values))
        depth = self.values.shape[1].bit_length() - 1
        for first in range(0, len(x), SCORE_ROWS):
            part = x[first:first + SCORE_ROWS]
            rows, node = np.arange(len(part))[:, None], np.zeros((len(part), len(trees)), np.int64)
            for _ in range(depth):
                right = part[rows, self.features[trees, node]] > self.thresholds[trees, node]
                node = 2 * node + 1 + right
            leaves = self.values[trees, node - self.features.shape[1]]
            out[first:first + len(part)] = self.start + leaves.sum(axis=1)
        return 1 / (1 + np.exp(-out))


@dataclass
class _Block:
    """Rows of one set in a partition: folds, feature ranges, labels, hashes and margins by fold.

    ``bins`` has a line for each feature, ``margins`` one for each fold.
    """
    number: int
    folds: np.ndarray
    bins: np.ndarray
    labels: np.ndarray
    hashes: np.ndarray
    margins: np.ndarray

    def nodes(self, rows: np.ndarray, splits: np.ndarray, levels: int) -> np.ndarray:
        """The place within its level that each row reaches after ``levels`` splits of one model."""
        place = np.zeros(len(rows), np.int64)
        for level in range(levels):
            feature, last = splits[:, (1 << level) - 1:].take(place, axis=1)
            place = 2 * place + (self.bins.ravel().take(feature * len(self.folds) + rows) > last)
        return place

    def histograms(self, splits: np.ndarray, level: int, sampled: np.ndarray, curved: bool,
                   unit: float = 0.0) -> np.ndarray:
        """Rows, gradients and, if ``curved``, curvatures by fold, node, feature and range.

        With a ``unit``, a power of 2, each gradient and curvature is rounded to a multiple of it.
        """
        total = np.zeros((2 + curved, len(self.margins), len(self.bins), MAX_BINS << level))
        for fold, margins in enumerate(self.margins):
            chosen = np.flatnonzero(sampled & (self.folds != fold))
            for first in range(0, len(chosen), HISTOGRAM_ROWS):
                rows = chosen[first:first + HISTOGRAM_ROWS]
                node = self.nodes(rows, splits[:, fold], level) * MAX_BINS
                p = 1 / (1 + np.exp(-margins[rows]))
                weights = [self.labels[rows] - p, p * (1 - p)][:1 + curved]
                if unit:
                    weights = [np.rint(w / unit) * unit for w in weights]
                for feature, bins in enumerate(self.bins):
                    at = node + bins[rows]
                    for out, weight in zip(total[:, fold, feature], [None, *weights]):
                        out += np.bincount(at, weight, len(out))
        return total.reshape(*total.shape[:3], 1 << level, MAX_BINS).swapaxes(2, 3)

    def grown(self, splits: np.ndarray, values: np.ndarray) -> _Block:
        """The block with a tree added to every fold's margins."""
        rows, levels = np.arange(len(self.folds)), values.shape[1].bit_length() - 1
        margins = np.stack([m + values[fold].take(self.nodes(rows, splits[:, fold], levels))
                            for fold, m in enumerate(self.margins)])
        return _Block(self.number, self.folds, self.bins, self.labels, self.hashes, margins)


def _sampled(hashes: np.ndarray, tree: int, settings: GBTSettings) -> np.ndarray:
    """Which rows a tree sees: drawn by a hash, so that a repeated task draws the same ones."""
    mixed = (hashes ^ np.uint64(settings.seed + 7919 * tree)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(11)) < np.uint64(int(settings.subsampling_rate * (1 << 53)))


def _best_splits(histogram: np.ndarray, min_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature and last range on the left for each model and node, and the sums of both sides.

    A node without a useful split sends all rows to the left.
    """
    left = histogram.cumsum(axis=-1)
    whole = left[..., :1, -1:]
    right = whole - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[1] ** 2 / left[0] + right[1] ** 2 / right[0]
        before = (whole[1] ** 2 / whole[0])[..., 0, 0]
    gain[(left[0] < min_rows) | (right[0] < min_rows)] = -np.inf
    flat = gain.reshape(*gain.shape[:2], -1)
    best = flat.argmax(axis=-1)
    useful = np.take_along_axis(flat, best[..., None], -1)[..., 0] > before + 1e-9
    best = np.where(useful, best, MAX_BINS - 1)
    sides = [np.take_along_axis(s.reshape(*s.shape[:3], -1), best[None, ..., None], -1)[..., 0]
             for s in (left, right)]
    return np.stack([best // MAX_BINS, best % MAX_BINS]), np.stack(sides, axis=-1)


def _block(rows: pd.DataFrame, cuts: list[np.ndarray], width: int, starts: np.ndarray) -> _Block:
    """The rows of one set as a block."""
    x = np.stack(rows["features"].to_numpy())
    bins = np.zeros((width, len(rows)), np.uint8)
    for i, cut in enumerate(cuts):
        bins[i] = np.searchsorted(cut, x[:, i])
    return _Block(int(rows["set"].iloc[0]), rows["fold"].to_numpy(), bins,
                  rows["label"].to_numpy(np.int8), rows["hash"].to_numpy().view(np.uint64),
                  np.repeat(starts[:, None], len(rows), axis=1))


def _grow(n_models: int, settings: GBTSettings,
          best: Callable[[np.ndarray, int, int], tuple[np.ndarray, np.ndarray]],
          add: Callable[[np.ndarray, np.ndarray], None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The splits and leaf values of every tree, by model.

    ``best`` finds the next splits for given splits, level and tree; ``add`` takes a finished tree.
    """
    trees = []
    for tree in range(settings.max_iter):
        splits = np.zeros((2, n_models, (1 << settings.max_depth) - 1), np.int64)
        for level in range(settings.max_depth):
            first = (1 << level) - 1
            splits[:, :, first:2 * first + 1], sides = best(splits, level, tree)
        values = settings.step_size * np.divide(
            sides[1], sides[2], out=np.zeros_like(sides[1]), where=sides[2] > 1e-12)
        trees.append((splits, values.reshape(n_models, -1)))
        add(*trees[-1])
    return trees


def _grow_distributed(rows: DataFrame, cuts: dict[int, list[np.ndarray]], width: int,
                      starts: np.ndarray, settings: GBTSettings) -> list[list[tuple]]:
    """The trees of every set, from one job per tree level over all rows.

    The tasks find the best splits themselves. Where a set lies in several partitions, the histograms
    of each of its models are first shuffled to one task and added up. Every task reports to the driver
    at every level, so there are no more tasks than cores, however many sets and partitions there are,
    unless a task would hold over BLOCKS_PER_TASK blocks.
    """
    n_sets, n_folds = starts.shape
    n_models = n_sets * n_folds

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if parts:
            own = pd.concat(parts)
            yield pd.DataFrame({"block": [pickle.dumps(_block(part, cuts[i], width, starts[i]))
                                          for i, part in own.groupby("set")]})

    blocks = rows.mapInPandas(pack, "block binary").rdd.map(lambda row: pickle.loads(row.block))
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    n_blocks = blocks.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_blocks, max(cores, -(-n_blocks // BLOCKS_PER_TASK)))
    # A union may lay the rows of all sets in the same partitions: the blocks are dealt out evenly.
    states = [blocks.zipWithIndex().map(lambda pair: pair[::-1]).partitionBy(n_tasks, int).values()
              .persist(StorageLevel.MEMORY_AND_DISK)]
    states[0].count()
    blocks.unpersist()

    def of_set(array: np.ndarray, number: int, axis: int) -> np.ndarray:
        return array.take(range(number * n_folds, (number + 1) * n_folds), axis)

    def best(splits: np.ndarray, level: int, tree: int) -> tuple[np.ndarray, np.ndarray]:
        curved = level == settings.max_depth - 1

        def histograms(block: _Block) -> Iterator[tuple[int, np.ndarray]]:
            found = block.histograms(of_set(splits, block.number, 1), level,
                                     _sampled(block.hashes, tree, settings), curved, UNIT)
            for fold in range(n_folds):
                yield block.number * n_folds + fold, found[:, fold:fold + 1]

        sums = states[-1].flatMap(histograms)
        if n_blocks > n_sets:
            sums = sums.reduceByKey(np.add, min(n_models, n_tasks))
        found = dict(sums.mapValues(
            lambda total: _best_splits(total, settings.min_instances_per_node)).collect())
        while len(states) > 1:  # the newest state is stored now
            states.pop(0).unpersist()
        return tuple(np.concatenate([found[i][part] for i in range(n_models)], axis=1)
                     for part in range(2))

    def add(splits: np.ndarray, values: np.ndarray) -> None:
        states.append(states[-1].map(lambda block: block.grown(
            of_set(splits, block.number, 1), of_set(values, block.number, 0))).persist(
            StorageLevel.MEMORY_AND_DISK))
        counter.append(None)
        if len(counter) % CHECKPOINT_TREES == 0:
            states[-1].checkpoint()

    counter: list[None] = []
    trees = _grow(n_models, settings, best, add)
    for state in states:
        state.unpersist()
    return [[(s[:, i:i + n_folds], v[i:i + n_folds]) for s, v in trees]
            for i in range(0, n_models, n_folds)]


def _grow_small(rows: DataFrame, cuts: dict[int, list[np.ndarray]], width: int,
                starts: np.ndarray, settings: GBTSettings) -> list[list[tuple]]:
    """The trees of every set of at most TASK_ROWS rows: one task per set, one job in all."""
    def fit(own: pd.DataFrame) -> pd.DataFrame:
        number = int(own["set"].iloc[0])
        state = [_block(own.sort_values("hash", kind="stable"), cuts[number], width, starts[number])]

        def best(splits: np.ndarray, level: int, tree: int) -> tuple[np.ndarray, np.ndarray]:
            return _best_splits(state[0].histograms(
                splits, level, _sampled(state[0].hashes, tree, settings),
                level == settings.max_depth - 1), settings.min_instances_per_node)

        def add(splits: np.ndarray, values: np.ndarray) -> None:
            state[0] = state[0].grown(splits, values)

        trees = _grow(starts.shape[1], settings, best, add)
        return pd.DataFrame({"set": [number], "trees": [pickle.dumps(trees)]})

    found = rows.groupBy("set").applyInPandas(fit, "set int, trees binary").collect()
    return [pickle.loads(r["trees"]) for r in sorted(found, key=lambda r: r["set"])]


def fit_together(rows: DataFrame, n_folds: int, settings: GBTSettings = GBTSettings()
                 ) -> list[list[BoostedTrees]]:
    """For every set, one model per fold, fitted on the set's other folds.

    ``rows`` has set (0, 1, ... without gaps), fold, features (array of double), label (0 or 1) and
    hash (long, the seed of the row's draws). Rows with a fold outside 0 to n_folds - 1 serve all
    models of their set. The order of the rows only matters for the last digits of the sums.
    """
    # Rows that the caller keeps stay kept.
    persist_here = not rows.storageLevel.useMemory and not rows.storageLevel.useDisk
    if persist_here:
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    sizes = rows.groupBy("set", "fold").agg(F.count("*").alias("n"), F.sum("label").alias("ones"),
                                            F.max(F.size("features")).alias("width")).collect()
    n_sets = 1 + max((r["set"] for r in sizes), default=-1)
    starts = np.zeros((n_sets, n_folds))
    for number in range(n_sets):
        for fold in range(n_folds):
            own = [r for r in sizes if r["set"] == number and r["fold"] != fold]
            ones, n = sum(r["ones"] for r in own), sum(r["n"] for r in own)
            starts[number, fold] = np.log((ones + 0.5) / (n - ones + 0.5))
    width = max((r["width"] for r in sizes), default=0)
    steps = [i / MAX_BINS for i in range(1, MAX_BINS)]
    found = rows.groupBy("set").agg(*(
        F.percentile_approx(F.get("features", F.lit(i)), steps, 10_000).alias(f"f{i}")
        for i in range(width))).collect()
    cuts = {r["set"]: [np.unique(r[f"f{i}"]) for i in range(width) if r[f"f{i}"]] for r in found}
    largest = max((sum(r["n"] for r in sizes if r["set"] == i) for i in range(n_sets)), default=0)
    grow = _grow_small if largest <= TASK_ROWS else _grow_distributed
    sets = grow(rows, cuts, width, starts, settings) if n_sets else []
    if persist_here:
        rows.unpersist()
    inner = (1 << settings.max_depth) - 1

    def threshold(own: list[np.ndarray], feature: int, last: int) -> float:
        return float(own[feature][last]) if last < len(own[feature]) else np.inf

    def model(number: int, fold: int) -> BoostedTrees:
        trees = sets[number]
        limits = [[threshold(cuts[number], f, b) for f, b in zip(*s[:, fold])] for s, _ in trees]
        return BoostedTrees(
            float(starts[number, fold]), np.array([s[0, fold] for s, _ in trees]).reshape(-1, inner),
            np.array(limits).reshape(-1, inner),
            np.array([v[fold] for _, v in trees]).reshape(-1, inner + 1))

    return [[model(i, fold) for fold in range(n_folds)] for i in range(n_sets)]
