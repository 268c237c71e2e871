"""Removal of byte strings that an earlier document already holds, by sparse suffix arrays.

Every 50-byte string contains a 25-byte anchor that its own bytes select, so equal strings share an
anchor at the same place. Anchors that only one document holds are dropped first. The others travel
with their neighbourhoods to the task of their anchor, equal ones of a block only once. There an
enhanced suffix array orders them, and a stack scan over its common-prefix lengths visits the
interval tree. In each interval, the bytes to the left tell which occurrences are the same repeat;
all of them but those of the first document are removed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.common import read
from carepulse.llm.word_hashes import mix

LENGTH = 50
ANCHOR = LENGTH // 2
SIDE = LENGTH - ANCHOR
#: Bytes of text in a block on average; a block is scanned together.
BLOCK_BYTES = 1 << 20
#: Neighbourhoods are cut from the text in runs of so many.
RUN_ROWS = 1 << 14
RUN_BYTES = 1 << 17
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = {w: np.uint64(pow(int(_BASE), w, 1 << 64)) for w in (1, 2, 4, 8, 16)}


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` neighbours, by doubling."""
    out, done = values, 1
    while done < width:
        step = min(done, width - done)
        out = pick(out[:-step], out[step:])
        done += step
    return out


def _anchors_of(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of texts that lie end to end in ``raw``."""
    n = len(raw) - ANCHOR + 1
    if len(raw) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    h1 = raw.astype(np.uint64) + np.uint64(1)
    h8 = h1
    for width in (1, 2, 4):
        h8 = h8[:-width] * _POWERS[width] + h8[width:]
    h16 = h8[:-8] * _POWERS[8] + h8[8:]
    h = mix((h1[:n] * _POWERS[8] + h8[1:n + 1]) * _POWERS[16] + h16[9:]) | np.uint64(1)
    least = _slide(h, SIDE + 1, np.minimum)
    for end in ends.tolist():
        least[max(end - LENGTH + 1, 0):end] = 0  # a string that starts here would leave its text
    edge = np.zeros(SIDE, np.uint64)
    at = np.flatnonzero(_slide(np.concatenate([edge, least, edge]), SIDE + 1, np.maximum) == h)
    return at, h[at]


class Block:
    """The documents of a block in order of doc_id, their bytes and their anchors."""

    def __init__(self, rows: pd.DataFrame) -> None:
        rows = rows.sort_values(["doc_id", "text"], kind="stable")
        self.ids = rows["doc_id"].to_numpy(np.int64)
        data = [t.encode("utf-8", "surrogatepass") for t in rows["text"]]
        self.raw = np.frombuffer(b"".join(data), np.uint8)
        self.ends = np.cumsum([len(d) for d in data])
        places, hashes, first = [], [], 0
        for i in range(len(data)):
            begin = self.ends[first] - len(data[first])
            if self.ends[i] - begin >= RUN_BYTES or i == len(data) - 1:
                at, found = _anchors_of(self.raw[begin:self.ends[i]],
                                        self.ends[first:i + 1] - begin)
                places.append(at + begin)
                hashes.append(found)
                first = i + 1
        self.at, self.hashes = np.concatenate(places), np.concatenate(hashes)
        self.owner = np.searchsorted(self.ends, self.at, side="right")

    def keys(self, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct hashes, whether two documents here hold each, the place of each anchor's hash
        among them, and the bounds of the buckets."""
        keys, first, which = np.unique(self.hashes, return_index=True, return_inverse=True)
        shared = np.zeros(len(keys), bool)
        shared[which[self.ids[self.owner] != self.ids[self.owner[first]][which]]] = True
        return keys, shared, which, np.searchsorted(bucket_of(keys, buckets), np.arange(buckets + 1))

    def neighbourhoods(self, used: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of 80 bytes around the anchors ``used``: sides' lengths, then the bytes in reach;
        the first anchor of each distinct row, and the place of each anchor's row among those."""
        at, owner = self.at[used], self.owner[used]
        begin = np.append(0, self.ends)[owner]
        left = np.minimum(at - begin, SIDE)
        right = np.minimum(self.ends[owner] - at - ANCHOR, SIDE)
        table = np.zeros((len(at), 80), np.uint8)
        table[:, 0], table[:, 1] = left, right
        edge, offset = np.zeros(SIDE, np.uint8), np.arange(-SIDE, ANCHOR + SIDE, dtype=np.int8)
        around = sliding_window_view(np.concatenate([edge, self.raw, edge]), len(offset))
        for run in (slice(i, i + RUN_ROWS) for i in range(0, len(at), RUN_ROWS)):
            inside = ((offset >= -left[run, None].astype(np.int8))
                      & (offset < ANCHOR + right[run, None].astype(np.int8)))
            table[run, 5:] = around[at[run]] * inside
        _, first, which = np.unique(row_hashes(table), return_index=True, return_inverse=True)
        return table, first, which


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets are equal ranges of the hash."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def row_hashes(table: np.ndarray) -> np.ndarray:
    """One 64-bit hash per row of 80 bytes."""
    out = np.zeros(len(table), np.uint64)
    for column in np.ascontiguousarray(table).view(np.uint64).T:
        out = mix(out * _BASE + column)
    return out


def valid_windows(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Bit k is set if the string that starts k bytes before the anchor lies in the document."""
    ones = np.int64(1)
    return ((ones << (left + 1)) - 1) & ~((ones << (SIDE - right)) - 1)


def repeats_by_interval(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For distinct neighbourhoods: the windows (as bits) that a smaller id's row holds too.

    The suffixes start at the anchors. An interval of the common-prefix tree holds the rows that
    agree on so many bytes from the anchor on; a window needs the rest of its bytes on the left.
    """
    order = np.argsort(np.ascontiguousarray(table[:, 5 + SIDE:]).view(f"S{LENGTH}").ravel(),
                       kind="stable")
    suffix, right = table[order, 5 + SIDE:], table[order, 1].astype(np.int64)
    same = suffix[1:] == suffix[:-1]
    common = np.where(same.all(axis=1), LENGTH, (~same).argmax(axis=1))
    common = np.minimum(common, ANCHOR + np.minimum(right[1:], right[:-1]))
    common = np.append(np.where(common < ANCHOR, -1, common - ANCHOR), -1).tolist()
    lefts = [bytes(row) for row in table[order, 5:5 + SIDE]]
    reach, own = table[order, 0].tolist(), ids[order].tolist()
    marks = [0] * len(order)

    def visit(low: int, high: int, longest: int, outer: int) -> None:
        """Windows that need outer + 1 to longest bytes after the anchor, over rows low to high."""
        for back in range(SIDE - longest, SIDE - outer):
            groups: dict[bytes, int] = {}
            for i in range(low, high):
                if reach[i] >= back:
                    key = lefts[i][SIDE - back:]
                    groups[key] = min(groups.get(key, own[i]), own[i])
            if len(groups) == high - low:
                break  # all differ, and do so with more bytes on the left
            for i in range(low, high):
                if reach[i] >= back and groups[lefts[i][SIDE - back:]] < own[i]:
                    marks[i] |= 1 << back

    stack: list[tuple[int, int]] = []  # (common bytes after the anchor, first row)
    for i, shared in enumerate(common):
        low = i
        while stack and stack[-1][0] > shared:
            longest, low = stack.pop()
            visit(low, i + 1, longest, max(shared, stack[-1][0] if stack else -1))
        if shared >= 0 and (not stack or stack[-1][0] < shared):
            stack.append((shared, low))
    out = np.zeros(len(order), np.int64)
    out[order] = marks
    return out


def remove_repeats(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of every document.

    A byte goes if it lies in a 50-byte string that also starts in a document with a smaller
    doc_id. Null texts count as empty; a null doc_id counts as smaller than all others. Rows that
    repeat a doc_id remove nothing from each other.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, size // BLOCK_BYTES)
    buckets = max(8, blocks // 2)
    rows = documents.select(
        F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"))

    def list_anchors(rows: pd.DataFrame) -> pd.DataFrame:
        keys, shared, _, bounds = Block(rows).keys(buckets)
        full = [b for b in range(buckets) if bounds[b] < bounds[b + 1]]
        return pd.DataFrame({
            "bucket": full, "block": rows["block"].iloc[0],
            "keys": [keys[bounds[b]:bounds[b + 1]].astype(np.uint32).tobytes() for b in full],
            "shared": [np.packbits(shared[bounds[b]:bounds[b + 1]]).tobytes() for b in full]})

    def find_repeated(rows: pd.DataFrame) -> pd.DataFrame:
        # Half a hash will do within a bucket: a rare false match is only compared in vain.
        parts = [np.frombuffer(k, np.uint32) for k in rows["keys"]]
        bounds = np.cumsum([len(p) for p in parts])[:-1]
        shared = np.concatenate([np.unpackbits(np.frombuffer(s, np.uint8), count=len(p))
                                 for s, p in zip(rows["shared"], parts)])
        _, which, times = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        many = (times > 1) | (np.bincount(which, weights=shared) > 0)
        return pd.DataFrame({"block": rows["block"], "bucket": rows["bucket"],
                             "used": [np.packbits(x).tobytes()
                                      for x in np.split(many[which], bounds)]})

    def send(rows: pd.DataFrame, repeated: pd.DataFrame) -> pd.DataFrame:
        columns = ["bucket", "block", "places", "ids", "rows"]
        if rows.empty or repeated.empty:
            return pd.DataFrame(columns=columns)
        block = Block(rows)
        keys, _, which, bounds = block.keys(buckets)
        used = np.zeros(len(keys), bool)
        for bucket, bits in zip(repeated["bucket"], repeated["used"]):
            low, high = bounds[bucket], bounds[bucket + 1]
            used[low:high] = np.unpackbits(np.frombuffer(bits, np.uint8), count=high - low)
        used = np.flatnonzero(used[which])
        table, first, _ = block.neighbourhoods(used)
        target = bucket_of(block.hashes[used[first]], buckets)
        order = np.argsort(target, kind="stable")
        first, cuts = first[order], np.searchsorted(target[order], np.arange(buckets + 1))
        # The list of the anchors in use returns to this block with the answers.
        out = [(int(rows["block"].iloc[0]) % buckets, rows["block"].iloc[0],
                used.astype(np.int32).tobytes(), b"", b"")]
        for b in range(buckets):
            own = first[cuts[b]:cuts[b + 1]]
            if len(own):
                out.append((b, rows["block"].iloc[0], own.astype(np.int32).tobytes(),
                            block.ids[block.owner[used[own]]].tobytes(),
                            pa.compress(table[own].tobytes(), "zstd", asbytes=True)))
        return pd.DataFrame(out, columns=columns)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        lists = rows[rows["ids"].str.len() == 0]
        asked = rows[rows["ids"].str.len() > 0]
        out = [(b, True, p, b"") for b, p in zip(lists["block"], lists["places"])]
        if len(asked):
            ids = np.frombuffer(b"".join(asked["ids"]), np.int64)
            table = np.frombuffer(b"".join(
                pa.decompress(r, 10 * len(i), "zstd", asbytes=True)  # 80 bytes beside 8 of the id
                for r, i in zip(asked["rows"], asked["ids"])), np.uint8).reshape(-1, 80)
            hashes = row_hashes(table)
            order = np.lexsort((ids, hashes))
            new = np.append(True, np.diff(hashes[order]) != 0)
            first = order[new]
            marks = np.zeros(len(ids), np.int64)
            marks[order] = valid_windows(table[:, 0].astype(np.int64),
                                         table[:, 1].astype(np.int64))[order]
            marks[first] = repeats_by_interval(table[first], ids[first])
            cuts = np.cumsum([len(p) // 4 for p in asked["places"]])[:-1]
            out += [(b, False, p, m.astype(np.int32).tobytes())
                    for b, p, m in zip(asked["block"], asked["places"], np.split(marks, cuts))]
        return pd.DataFrame(out, columns=["block", "listed", "places", "marks"])

    def remove(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows)
        change = np.zeros(len(block.raw) + 1, np.int64)
        for places in answers.loc[answers["listed"].astype(bool), "places"]:
            used = np.frombuffer(places, np.int32)
            table, first, which = block.neighbourhoods(used)
            marks = np.zeros(len(used), np.int64)
            for at, found in answers.loc[~answers["listed"].astype(bool), ["places", "marks"]].values:
                marks[np.frombuffer(at, np.int32)] = np.frombuffer(found, np.int32)
            ids = block.ids[block.owner[used]]
            later = ids > ids[first][which]
            marks = np.where(later, valid_windows(table[:, 0].astype(np.int64),
                                                  table[:, 1].astype(np.int64)),
                             marks[first][which])
            for back in range(SIDE + 1):
                start = block.at[used[(marks >> back) & 1 == 1]] - back
                np.add.at(change, start, 1)
                np.add.at(change, start + LENGTH, -1)
        gone = np.cumsum(change)[:-1] > 0
        out, begin = [], 0
        for doc_id, end in zip(block.ids, block.ends):
            own = gone[begin:end]
            spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
            out.append((doc_id, end - begin, int(own.sum()), spans,
                        hashlib.sha256(block.raw[begin:end][~own].tobytes()).hexdigest()))
            begin = end
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans",
                                          "kept_sha256"])

    by_block = rows.groupBy("block")
    listed = by_block.applyInPandas(
        list_anchors, "bucket long, block long, keys binary, shared binary")
    repeated = listed.groupBy("bucket").applyInPandas(
        find_repeated, "block long, bucket long, used binary")
    asked = by_block.cogroup(repeated.groupBy("block")).applyInPandas(
        send, "bucket long, block long, places binary, ids binary, rows binary")
    answers = asked.groupBy("bucket").applyInPandas(
        compare, "block long, listed boolean, places binary, marks binary")
    result = by_block.cogroup(answers.groupBy("block")).applyInPandas(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return result.withColumn("doc_id", F.nullif("doc_id", F.lit(-(1 << 63))))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document once strings of earlier documents are removed."""
    return remove_repeats(read(spark, folder, "documents"))
