"""Near-duplicate documents by improved consistent weighted sampling.

A document is a weighted set of five-word shingles. A shingle weighs its count in the document times
the mean inverse document frequency of its words. Consistent weighted samples agree between two
documents with about the probability of their weighted Jaccard similarity. Samples are banded into
keys; within a key, a spanning tree over finer sketches picks which documents to compare first, so a
group of n documents yields n - 1 pairs. The exact weighted Jaccard similarity verifies every pair.
Documents that share a key but are still in different classes are then all compared exactly, so no
link between documents of one key is missing. Connected components of the links are the classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.common import checkpointed, read, texts
from carepulse.llm.components import components
from carepulse.llm.word_hashes import combine, hash_words, mix, runs, shingles

WIDTH = 5
SIMILARITY = 0.8
BANDS = 9
ROWS = 3
#: Document frequencies are kept by word hash; the table is broadcast whatever the corpus size.
FREQUENCY_BITS = 18
#: Bytes of the finer sketch.
SKETCH = 128
#: Documents of one key are compared in parts of this size; the hubs of the parts meet afterwards.
PART = 512
#: Shingles that one document is compared with at a time.
RUN_SHINGLES = 1 << 17
SEED = 17


def _quantiles(bits: int) -> np.ndarray:
    """Quantiles of the Gamma(2, 1) distribution at 2**bits evenly spaced probabilities."""
    grid = np.concatenate([np.geomspace(1e-5, 0.5, 40_000), np.linspace(0.5, 30, 60_000)])
    share = -np.expm1(-grid) - grid * np.exp(-grid)
    return np.interp((np.arange(1 << bits) + 0.5) / (1 << bits), share, grid)


def word_frequencies(documents: DataFrame) -> np.ndarray:
    """Inverse document frequency of each word bucket, counted over all documents."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, rows_seen = np.zeros(1 << FREQUENCY_BITS, np.int64), 0
        for rows in batches:
            values = rows["text"].tolist()
            rows_seen += len(values)
            for run in runs(values):
                hashes, counts = hash_words(values[run])
                owners = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
                own = np.unique((owners << np.uint64(FREQUENCY_BITS))
                                | (hashes >> np.uint64(64 - FREQUENCY_BITS)))
                total += np.bincount(own.astype(np.int64) & ((1 << FREQUENCY_BITS) - 1),
                                     minlength=len(total))
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": np.append(used, -1), "n": np.append(total[used], rows_seen)})

    found = (texts(documents).mapInPandas(count, "bucket int, n long").groupBy("bucket")
             .agg(F.sum("n").alias("n")).toPandas())  # one row per bucket at most
    n = np.zeros(1 << FREQUENCY_BITS)
    own = found[found["bucket"] >= 0]
    n[own["bucket"]] = own["n"]
    total = found.loc[found["bucket"] < 0, "n"].sum()
    return np.log((total + 1) / (n + 1)).astype(np.float32) + np.float32(0.1)


def weighted_shingles(values: list[str], idf: np.ndarray
                      ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Owner, hash and weight of every distinct shingle, by owner; and a digest of each text's words."""
    hashes, counts = hash_words(values)
    places, owners = shingles(hashes, counts, WIDTH)
    keys = combine(hashes, counts, places, owners, WIDTH)
    rarity = np.append(0, np.cumsum(idf[(hashes >> np.uint64(64 - FREQUENCY_BITS)).astype(int)],
                                    dtype=np.float64))
    ends = np.minimum(places + WIDTH, np.cumsum(counts)[owners])
    weights = (rarity[ends] - rarity[places]) / np.maximum(ends - places, 1)
    order = np.lexsort((keys, owners))
    keys, owners, weights = keys[order], owners[order], weights[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
    starts = np.flatnonzero(new)
    times = np.diff(np.append(starts, len(keys)))
    place = np.arange(len(hashes), dtype=np.uint64)
    start = np.repeat(np.cumsum(counts) - counts, counts).astype(np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(mix(hashes + (place - start) * np.uint64(SEED)),
                                             dtype=np.uint64))
    bounds = np.append(0, np.cumsum(counts))
    return (owners[starts], keys[starts], weights[starts] * times,
            sums[bounds[1:]] - sums[bounds[:-1]])


class Sampler:
    """Draws the consistent weighted samples and the finer sketch of many documents at once."""

    def __init__(self) -> None:
        self.log_c = np.log(_quantiles(16)).astype(np.float32)
        self.r = _quantiles(8).astype(np.float32)
        self.beta = ((np.arange(256) + 0.5) / 256).astype(np.float32)
        self.seeds = np.random.default_rng(SEED).integers(1, 1 << 32, BANDS * ROWS, np.uint32)

    def draw(self, owners: np.ndarray, keys: np.ndarray, weights: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray]:
        """Band keys and sketches, one row for each owner that occurs."""
        starts = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
        small, log_s = (keys >> np.uint64(32)).astype(np.uint32), np.log(weights, dtype=np.float32)
        name = keys & np.uint64(0xFFFFFFFF)
        samples = np.empty((len(self.seeds), len(starts)), np.uint64)
        for k, seed in enumerate(self.seeds):
            h = (small ^ seed) * np.uint32(0x85EBCA6B)
            h = (h ^ (h >> np.uint32(13))) * np.uint32(0xC2B2AE35)
            h ^= h >> np.uint32(16)
            r, beta = self.r[(h >> np.uint32(8)) & np.uint32(255)], self.beta[h & np.uint32(255)]
            level = np.floor(log_s / r + beta) - beta + np.float32(1)
            log_a = self.log_c[h >> np.uint32(16)] - r * level
            order = (log_a + np.float32(1000)).view(np.uint32).astype(np.uint64)
            samples[k] = np.minimum.reduceat((order << np.uint64(32)) | name, starts) \
                & np.uint64(0xFFFFFFFF)
        bands = np.zeros((len(starts), BANDS), np.uint64)
        for b in range(BANDS):
            for row in samples[b * ROWS:(b + 1) * ROWS]:
                bands[:, b] = mix(bands[:, b] * np.uint64(31) + row + np.uint64(b + 1))
        return bands.view(np.int64), self.sketch(starts, owners, keys, weights)

    @staticmethod
    def sketch(starts: np.ndarray, owners: np.ndarray, keys: np.ndarray, weights: np.ndarray
               ) -> np.ndarray:
        """One byte per bin: a name of the bin's first shingle in a weighted random order."""
        row = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(owners))))
        h = mix(keys ^ np.uint64(SEED))
        wait = -np.log(((h >> np.uint64(40)) + np.float64(0.5)) / (1 << 24)) / weights
        bins = row * SKETCH + (h & np.uint64(SKETCH - 1)).astype(np.int64)
        order = np.lexsort((wait, bins))
        first = order[np.flatnonzero(np.append(True, np.diff(bins[order]) != 0))]
        out = np.zeros(len(starts) * SKETCH, np.uint8)
        out[bins[first]] = 1 + ((h[first] >> np.uint64(8)) % np.uint64(255)).astype(np.uint8)
        return out.reshape(-1, SKETCH)


def signatures(documents: DataFrame, idf: np.ndarray) -> DataFrame:
    """doc_id, a digest of the words, band keys and sketch; without words the last two are null."""
    shared = documents.sparkSession.sparkContext.broadcast(idf)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sampler = Sampler()
        for rows in batches:
            values = rows["text"].tolist()
            for run in runs(values):
                owners, keys, weights, digests = weighted_shingles(values[run], shared.value)
                bands, sketches = [None] * len(digests), [None] * len(digests)
                if len(owners):
                    found, drawn = sampler.draw(owners, keys, weights)
                    for i, own, sketch in zip(np.unique(owners), found.tolist(), drawn):
                        bands[i], sketches[i] = own, sketch.tobytes()
                yield pd.DataFrame({"doc_id": rows["doc_id"].iloc[run],
                                    "digest": digests.view(np.int64), "bands": bands,
                                    "sketch": sketches})

    return texts(documents).mapInPandas(
        sign, "doc_id long, digest long, bands array<long>, sketch binary")


def spanning_pairs(ids: np.ndarray, sketches: np.ndarray) -> tuple[list[tuple[int, int]], int]:
    """Edges of a maximum spanning tree by sketch agreement, and the most central document.

    Whatever the threshold, two documents that a chain of similar documents connects are connected
    in the tree too. Prim's algorithm needs one row of similarities at a time.
    """
    n = len(ids)
    best, near = np.full(n, -1.0), np.zeros(n, np.int64)
    open_, at, pairs, total = np.ones(n, bool), 0, [], np.zeros(n)
    for _ in range(n - 1):
        open_[at] = False
        alike = (sketches == sketches[at]).sum(axis=1)
        total += alike
        closer = open_ & (alike > best)
        best[closer], near[closer] = alike[closer], at
        at = int(np.where(open_, best, -1.0).argmax())
        pairs.append((int(ids[near[at]]), int(ids[at])))
    return pairs, int(total.argmax())


def candidate_pairs(signed: DataFrame) -> DataFrame:
    """Pairs (a, b) worth comparing: spanning trees over the documents that share a band key."""
    keyed = signed.select("doc_id", "sketch", F.explode("bands").alias("key"))
    sizes = keyed.groupBy("key").count().where("count > 1")

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        """Trees of all groups of a batch; a last row per group names its hub."""
        out = []
        for key, ids, sketches in zip(rows["key"], rows["ids"], rows["sketches"]):
            table = np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, SKETCH)
            pairs, hub = spanning_pairs(np.asarray(ids), table)
            out += [(key, a, b, None) for a, b in pairs]
            out.append((key, ids[hub], ids[hub], sketches[hub]))
        return pd.DataFrame(out, columns=["key", "a", "b", "sketch"])

    pairs, level = None, keyed.join(sizes, "key").withColumn(
        "parts", F.ceil(F.col("count") / PART).cast("int"))
    while True:
        part = F.pmod(F.xxhash64("doc_id"), "parts")
        found = checkpointed(
            level.groupBy("key", part.alias("part"), "parts").agg(
                F.collect_list("doc_id").alias("ids"), F.collect_list("sketch").alias("sketches"))
            .select("key", "ids", "sketches", "parts").mapInPandas(
                lambda batches: (link(rows) for rows in batches),
                "key long, a long, b long, sketch binary"))
        own = found.where("a != b").select("a", "b")
        pairs = own if pairs is None else pairs.union(own)
        hubs = found.where("a = b")
        sizes = hubs.groupBy("key").count().where("count > 1")
        level = hubs.select("key", F.col("a").alias("doc_id"), "sketch").join(sizes, "key")
        level = level.withColumn("parts", F.ceil(F.col("count") / PART).cast("int"))
        if not sizes.limit(1).count():
            break
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def similar_pairs(documents: DataFrame, pairs: DataFrame, idf: np.ndarray, least: float
                  ) -> DataFrame:
    """The pairs whose weighted Jaccard similarity over whole texts is at least ``least``."""
    shared = documents.sparkSession.sparkContext.broadcast(idf)

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            keep = []
            for left, right in zip(rows["x"], rows["y"]):
                owners, keys, weights, _ = weighted_shingles([left, right], shared.value)
                n = int(np.searchsorted(owners, 1))
                _, i, j = np.intersect1d(keys[:n], keys[n:], True, return_indices=True)
                common = np.minimum(weights[:n][i], weights[n:][j]).sum()
                keep.append(common >= least * (weights.sum() - common))
            yield rows.loc[keep, ["a", "b"]]

    sides = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("_id"))
    own = texts(documents).select(F.col("doc_id").alias("_id"), "text")
    joined = own.join(sides, "_id").groupBy("a", "b").agg(
        F.min_by("text", "_id").alias("x"), F.max_by("text", "_id").alias("y"))
    return joined.mapInPandas(verify, "a long, b long")


def block_links(ids: np.ndarray, values: list[str], roots: np.ndarray, bands: np.ndarray,
                left: np.ndarray, right: np.ndarray, main: int, band: int, idf: np.ndarray,
                least: float) -> list[tuple[int, int]]:
    """Links that join different classes, from comparing each ``left`` document with each ``right``.

    Skips pairs that links already connect, and those that share one of the first ``band`` keys,
    since they meet there. Two documents outside class ``main`` meet in two blocks and are
    compared in one.
    """
    found = [(weighted_shingles(values[run], idf), run) for run in runs(values)]
    counts = np.concatenate([np.bincount(f[0], minlength=run.stop - run.start) for f, run in found])
    weights = np.concatenate([f[2] for f, _ in found])
    names = np.unique(np.concatenate([f[1] for f, _ in found]), return_inverse=True)[1]
    ends = np.cumsum(counts)
    starts = ends - counts
    totals = np.bincount(np.repeat(np.arange(len(ids)), counts), weights, len(ids))
    own, roots, links = np.zeros(len(names) + 1), roots.copy(), []
    once = roots == main
    for x in np.flatnonzero(left):
        near = np.flatnonzero(
            right & (roots != roots[x]) & (once | (ids > ids[x]))
            & (np.minimum(totals, totals[x]) >= 0.999 * least * np.maximum(totals, totals[x]))
            & ~(bands[:, :band] == bands[x, :band]).any(axis=1))
        if not len(near):
            continue
        mine = slice(starts[x], ends[x])
        own[names[mine]] = weights[mine]
        # A bounded number of shingles at a time, whatever the length of the texts.
        cuts = np.flatnonzero(np.diff(np.cumsum(counts[near]) // RUN_SHINGLES)) + 1
        for some in np.split(near, cuts):
            some = some[roots[some] != roots[x]]
            sizes = counts[some]
            at = np.arange(sizes.sum()) + np.repeat(starts[some] - np.cumsum(sizes) + sizes, sizes)
            common = np.bincount(np.repeat(np.arange(len(some)), sizes),
                                 np.minimum(own[names[at]], weights[at]), len(some))
            for y in some[common >= least * (totals[x] + totals[some] - common)]:
                if roots[y] != roots[x]:
                    links.append((int(ids[x]), int(ids[y])))
                    roots[roots == roots[y]] = roots[x]
        own[names[mine]] = 0
    return links


def missing_links(documents: DataFrame, signed: DataFrame, roots: DataFrame, idf: np.ndarray,
                  least: float) -> DataFrame:
    """Links (a, b) between documents that share a band key but have different ``roots`` so far.

    The documents outside a key's largest class meet all documents of the key, in blocks of about
    PART documents a side. A key whose documents are all in one class costs nothing.
    """
    shared = documents.sparkSession.sparkContext.broadcast(idf)
    keyed = signed.join(roots, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", F.coalesce("root", "doc_id").alias("root"),
        F.posexplode("bands").alias("band", "key"))
    split = keyed.groupBy("key", "root").count().groupBy("key").agg(
        F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("classes"),
        F.ceil(F.sum("count") / PART).alias("parts"),
        F.ceil((F.sum("count") - F.max("count")) / PART).alias("outer_parts")).where("classes > 1")
    part = F.pmod(F.xxhash64("doc_id"), "parts")
    outer_part = F.pmod(F.xxhash64("doc_id", F.lit(SEED)), "outer_parts")
    outside = F.col("root") != F.col("main")

    def block(i, j, left, right):
        return F.struct(i.alias("i"), j.alias("j"), left.alias("left"), right.alias("right"))

    zero = F.lit(0).cast("long")
    as_right = F.transform(F.sequence(zero, F.col("outer_parts") - 1), lambda i: block(
        i, part, outside & (i == outer_part), F.lit(True)))
    as_left = F.transform(
        F.filter(F.sequence(zero, F.col("parts") - 1), lambda j: outside & (j != part)),
        lambda j: block(outer_part, j, F.lit(True), F.lit(False)))
    members = keyed.join(split, "key").select(
        "doc_id", "root", "band", "key", "main", F.inline(F.concat(as_right, as_left)))
    blocks = (members.join(signed.select("doc_id", "bands"), "doc_id")
              .join(texts(documents), "doc_id").groupBy("key", "band", "main", "i", "j")
              .agg(F.collect_list(F.struct("doc_id", "text", "root", "bands", "left", "right"))
                   .alias("m")).select("band", "main", *(
                  F.col(f"m.{c}") for c in ("doc_id", "text", "root", "bands", "left", "right"))))

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for r in rows.itertuples(index=False):
                out += block_links(r.doc_id, list(r.text), r.root, np.stack(r.bands), r.left,
                                   r.right, r.main, r.band, shared.value, least)
            yield pd.DataFrame(out, columns=["a", "b"])

    return blocks.mapInPandas(verify, "a long, b long")


def near_duplicate_classes(documents: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """doc_id and class_id, the least doc_id of its class, for every document.

    Documents with the same words share a class from the start. A document without words, or with
    a null doc_id, is a class of its own.
    """
    idf = word_frequencies(documents)
    signed = checkpointed(signatures(documents, idf))
    wordy = signed.where(F.col("bands").isNotNull() & F.col("doc_id").isNotNull())
    one = wordy.groupBy("digest").agg(F.min_by(F.struct("doc_id", "bands", "sketch"), "doc_id")
                                      .alias("s")).select("digest", "s.*")
    one = checkpointed(one)
    links = similar_pairs(documents, candidate_pairs(one), idf, least)
    roots = components(links)
    missing = checkpointed(missing_links(documents, one, roots, idf, least))
    if missing.limit(1).count():
        roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
                           .union(missing))
    classes = (one.select("digest", "doc_id").join(roots, F.col("doc_id") == F.col("node"), "left")
               .select("digest", F.coalesce("root", "doc_id").alias("class_id")))
    worded = wordy.select("doc_id", "digest").join(classes, "digest").select("doc_id", "class_id")
    return worded.union(signed.where(F.col("bands").isNull() | F.col("doc_id").isNull())
                        .select("doc_id", F.col("doc_id").alias("class_id")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document of the folder."""
    return near_duplicate_classes(read(spark, folder, "documents"))
