"""Exact deduplication of an incoming batch against an immutable snapshot.

A snapshot keeps one entry per distinct text, by SHA-256 digest, and one static binary-fuse filter
per bucket of digests. Incoming digests are screened by the filters. Positives join the
snapshot's exact entries, and their texts are compared byte for byte. Copies within the incoming
batch are grouped on their own, so most of a batch never meets the snapshot.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.common import checkpointed, read

BUCKET_ENTRIES = 50_000
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _slots(keys: np.ndarray, seed: int, segment: int, span: int) -> np.ndarray:
    """The three slots of each key, in three neighbouring segments."""
    h = (keys ^ np.uint64(seed)) * _MIX
    h ^= h >> np.uint64(31)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(29)
    first = ((h >> np.uint64(32)) * np.uint64(span)) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    return np.stack([first, (first + np.uint64(segment)) ^ (h & mask),
                     (first + np.uint64(2 * segment)) ^ ((h >> np.uint64(16)) & mask)]
                    ).astype(np.int64)


def _prints(keys: np.ndarray, seed: int) -> np.ndarray:
    h = (keys + np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)
    return (h >> np.uint64(48)).astype(np.uint16)


def build_filter(keys: np.ndarray) -> bytes:
    """A static binary-fuse filter of distinct uint64 ``keys``, with 16-bit fingerprints.

    Slots that one key alone uses are peeled off until no key is left; the fingerprints are then
    set in reverse order. A seed that leaves a cycle is replaced by the next one.
    """
    n = max(len(keys), 1)
    segment = 1 << max(2, int(np.floor(np.log(n) / np.log(3.33) + 2.25)))
    factor = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2)))
    span = max(1, int(np.ceil(n * factor / segment)) - 2) * segment
    size = span + 2 * segment
    for seed in range(1, 1000):
        slots = _slots(keys, seed, segment, span)
        degree = np.bincount(slots.ravel(), minlength=size)
        members = np.zeros(size, np.int64)
        for row in slots:
            np.bitwise_xor.at(members, row, np.arange(len(keys)))
        order, alone = [], np.flatnonzero(degree == 1)
        while len(alone):
            found, where = np.unique(members[alone], return_index=True)
            order.append((found, alone[where]))
            touched = slots[:, found]
            for row in touched:
                np.subtract.at(degree, row, 1)
                np.bitwise_xor.at(members, row, found)
            candidates = np.unique(touched)
            alone = candidates[degree[candidates] == 1]
        if sum(len(found) for found, _ in order) == len(keys):
            break
    else:
        raise ValueError("the keys of a filter must be distinct")
    table, prints = np.zeros(size, np.uint16), _prints(keys, seed)
    for found, own in reversed(order):
        table[own] = 0
        a, b, c = slots[:, found]
        table[own] = prints[found] ^ table[a] ^ table[b] ^ table[c]
    return np.array([seed, segment, span], np.int64).tobytes() + table.tobytes()


def in_filter(data: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter: always true for its own keys."""
    seed, segment, span = (int(x) for x in np.frombuffer(data, np.int64, 3))
    table = np.frombuffer(data, np.uint16, offset=24)
    a, b, c = _slots(keys, seed, segment, span)
    return _prints(keys, seed) == table[a] ^ table[b] ^ table[c]


def digests(documents: DataFrame) -> DataFrame:
    """doc_id and the SHA-256 of each text; a null text counts as empty."""
    return documents.select("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
                            .alias("digest"))


def entries(digested: DataFrame) -> DataFrame:
    """One row per distinct digest: its last doc_id and its number of rows."""
    return digested.groupBy("digest").agg(F.max("doc_id").alias("last_id"),
                                          F.count("*").alias("rows"))


def _bucketed(found: DataFrame, buckets: int) -> DataFrame:
    key = F.conv(F.substring("digest", 1, 15), 16, 10).cast("long")
    return found.select(F.pmod(key, F.lit(buckets)).alias("bucket"), key.alias("key"), "digest")


def snapshot_filters(snapshot: DataFrame, buckets: int) -> DataFrame:
    """One binary-fuse filter per bucket of the snapshot's digests."""
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.unique(rows["key"].to_numpy(np.uint64))
        return pd.DataFrame({"bucket": rows["bucket"].iloc[:1], "filter": [build_filter(keys)]})

    return (_bucketed(snapshot, buckets).select("bucket", "key").groupBy("bucket")
            .applyInPandas(build, "bucket long, filter binary"))


def screen(incoming: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The incoming digests that the snapshot's filters let through."""
    def test(rows: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or own.empty:
            return pd.DataFrame({"digest": pd.Series(dtype="str")})
        return rows.loc[in_filter(own["filter"].iloc[0], rows["key"].to_numpy(np.uint64)),
                        ["digest"]]

    return (_bucketed(incoming, buckets).groupBy("bucket").cogroup(filters.groupBy("bucket"))
            .applyInPandas(test, "digest string"))


def same_bytes(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """Of ``pairs`` (digest, new_id, old_id), those whose two texts are equal byte for byte."""
    wanted = pairs.select("digest", F.explode(F.array("new_id", "old_id")).alias("_id"))
    text = F.coalesce(F.col("text"), F.lit("")).alias("text")
    # An id can be repeated with other texts, so the digest has to match as well.
    found = documents.select("doc_id", text).join(wanted, F.col("doc_id").eqNullSafe(
        F.col("_id"))).where(F.sha2(F.col("text").cast("binary"), 256) == F.col("digest"))
    return (found.groupBy("digest").agg(F.min("text").alias("a"), F.max("text").alias("b"))
            .where(F.col("a") == F.col("b")).select("digest"))


def find_copies(documents: DataFrame, is_incoming: Column) -> DataFrame:
    """Group equal texts; ``is_incoming`` is a condition on doc_id that marks the new batch.

    Returns doc_id, keep_id (the largest doc_id of the group), group_size, kept and text_sha256.
    Null texts equal empty ones. Rows repeated with one doc_id count as rows of the group and
    are kept or dropped together.
    """
    marked = checkpointed(digests(documents).withColumn("incoming", is_incoming))
    old = checkpointed(entries(marked.where(~F.col("incoming"))))
    new = checkpointed(entries(marked.where("incoming")))
    buckets = max(1, old.count() // BUCKET_ENTRIES)
    positive = screen(new, snapshot_filters(old, buckets), buckets)
    pairs = (new.join(positive, "digest").select("digest", F.col("last_id").alias("new_id"))
             .join(old.select("digest", F.col("last_id").alias("old_id")), "digest"))
    merged = same_bytes(documents, pairs).withColumn("merged", F.lit(True))
    groups = (old.withColumn("incoming", F.lit(False))
              .unionByName(new.withColumn("incoming", F.lit(True)))
              .join(merged, "digest", "left")
              .withColumn("batch", F.when(F.col("merged"), F.lit(None)).otherwise(F.col("incoming"))))
    sizes = groups.groupBy("digest", "batch").agg(
        F.max("last_id").alias("keep_id"), F.sum("rows").alias("group_size"),
        F.collect_set("incoming").alias("members"))
    members = sizes.select("digest", F.explode("members").alias("incoming"), "keep_id",
                           "group_size")
    return marked.join(members, ["digest", "incoming"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def second_half() -> Column:
    """A condition that makes half of all documents the new batch, by a hash of doc_id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 2 == 1


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts among all documents, one half screened against the other."""
    return find_copies(read(spark, folder, "documents"), second_half())
