"""Prefix trie of conversations: which openings they share, and what storing those once would save.

A node stands for a distinct sequence of first turns. Totals over whole subtrees come from a centroid
decomposition of the parent links. Every component is split at its centroid, the node that leaves no
part with more than half of the turns. The total of what hangs below the centroid is added to the
nodes between it and the component's top. Components of many turns are split by Spark, all at the same
time, so the number of steps grows with the logarithm of the number of turns and not with the length
of a conversation. Components of at most COMPONENT_TURNS are finished within a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.llm.common import checkpointed

#: A component with at most this many turns at or below its nodes is finished in one task.
COMPONENT_TURNS = 1 << 14
#: Up to this many components, their centroids are broadcast; beyond it Spark plans the join by size.
BROADCAST_COMPONENTS = 100_000
#: Ended conversations are listed by ranges of so many ids before a node's digest is taken.
ID_RANGE = 4096
WORD = r"[^\x20\x09-\x0D]+"
TOTALS = ("leaves", "saved")


def _steps(turns: DataFrame) -> DataFrame:
    """conv_id, depth, node, parent, length and words of every turn.

    A node's key joins the hashes of its turns and their places, 128 bits in all; the root's is 0.
    Only hashes and numbers are shuffled, not texts.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), role, text).alias("b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    whole = Window.partitionBy("conv_id")
    ordered = whole.orderBy("turn", "a", "b")
    placed = hashed.select("conv_id", "turn", "a", "b", "words",
                           F.row_number().over(ordered).cast("long").alias("depth"))

    def own(c: str) -> Column:
        return F.xxhash64(F.col(c), F.col("depth"))

    so_far = whole.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    joined = placed.select("conv_id", "depth", "words", own("a").alias("a"), own("b").alias("b"),
                           F.bit_xor(own("a")).over(so_far).alias("node_a"),
                           F.bit_xor(own("b")).over(so_far).alias("node_b"),
                           F.count("*").over(whole).alias("length"))
    return joined.select(
        "conv_id", "depth", "length", "words",
        F.struct(F.col("node_a").alias("a"), F.col("node_b").alias("b")).alias("node"),
        F.struct(F.col("node_a").bitwiseXOR(F.col("a")).alias("a"),
                 F.col("node_b").bitwiseXOR(F.col("b")).alias("b")).alias("parent"))


def _root_key() -> Column:
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def _nodes(steps: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per node: node, parent, conv_id, depth, n_convs, words and ``below``, the turns of all
    members from this node on."""
    found = steps.groupBy("node").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"), F.count("*").alias("n_convs"),
        F.first("words").alias("words"), F.sum(F.col("length") - F.col("depth") + 1).alias("below"))
    turns = steps.agg(F.count("*").alias("turns"))
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    n_turns = turns.first()["turns"]
    return found.unionByName(root.where("n_convs > 0").select(
        _root_key().alias("node"), F.lit(None).cast("struct<a:long,b:long>").alias("parent"),
        "conv_id", F.lit(0).cast("long").alias("depth"), "n_convs",
        F.lit(0).cast("long").alias("words"), (F.col("n_convs") + n_turns).alias("below")))


def component_totals(parents: list[int], below: list[int], values: list[list[int]]) -> None:
    """Turn each list of ``values`` into subtree totals, by centroid decomposition of a forest.

    ``parents`` holds each node's parent, or -1 for a top; ``below`` the weight of its subtree.
    """
    children: list[list[int]] = [[] for _ in parents]
    tops: list[int] = []
    for node, parent in enumerate(parents):
        (children[parent] if parent >= 0 else tops).append(node)
    splits = []
    while tops:
        top = centroid = tops.pop()
        half = below[top] / 2
        while heavy := [c for c in children[centroid] if below[c] > half]:  # at most one
            centroid = heavy[0]
        splits.append((centroid, top, children[centroid]))
        tops += children[centroid]
        children[centroid] = []
        if centroid != top:
            children[parents[centroid]].remove(centroid)
            at = centroid
            while at != top:
                at = parents[at]
                below[at] -= below[centroid]
            tops.append(top)
    for centroid, top, parts in reversed(splits):  # the parts of a component come after it
        for total in values:
            total[centroid] += sum(total[p] for p in parts)
            at = centroid
            while at != top:
                at = parents[at]
                total[at] += total[centroid]


def _split_once(state: DataFrame, steps: DataFrame, limit: int) -> DataFrame | None:
    """``state`` with every component of over ``limit`` turns split at its centroid, or None."""
    large = state.groupBy("top").agg(F.max("below").alias("whole"), F.count("*").alias("nodes"))
    large = checkpointed(large.where((F.col("whole") > limit) & (F.col("nodes") > 1)))
    n = large.count()
    if n == 0:
        return None

    def small(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if n <= BROADCAST_COMPONENTS else df

    heavy = state.join(small(large), "top").where(2 * F.col("below") > F.col("whole"))
    centroids = checkpointed(heavy.groupBy("top").agg(F.max_by(F.struct(
        "node", "conv_id", "depth", "below"), "depth").alias("centroid")))
    # Below the centroid, a node's component starts at the turn after it, in any member conversation.
    after = steps.select(F.col("conv_id").alias("_conv"), F.col("depth").alias("_depth"),
                         F.col("node").alias("_next"), F.col("parent").alias("_at"))
    placed = state.join(small(centroids), "top", "left").join(
        after, (F.col("conv_id") == F.col("_conv")) & (F.col("depth") > F.col("centroid.depth"))
        & (F.col("_depth") == F.col("centroid.depth") + 1), "left")
    part = (F.when(F.col("node") == F.col("centroid.node"), F.col("node"))
            .when(F.col("_at") == F.col("centroid.node"), F.col("_next")))
    placed = checkpointed(placed.select(*state.columns, "centroid", part.alias("part")))
    totals = placed.where("part IS NOT NULL").groupBy("top").agg(
        *(F.sum(c).alias(f"_{c}") for c in TOTALS))
    # The nodes between a centroid and its component's top: earlier turns of the same conversation.
    centroids = centroids.join(small(totals), "top")
    path = steps.select("conv_id", F.col("depth").alias("_depth"), F.col("node").alias("_node")).join(
        small(centroids.withColumn("conv_id", F.col("centroid.conv_id"))), "conv_id").where(
        F.col("_depth") <= F.col("centroid.depth"))
    above = path.select("top", "_node", F.col("centroid.below").alias("_below"),
                        *(f"_{c}" for c in TOTALS))
    root = centroids.where(F.col("top") == _root_key()).select(
        "top", _root_key().alias("_node"), F.col("centroid.below").alias("_below"),
        *(f"_{c}" for c in TOTALS))
    above = above.union(root).distinct().withColumnRenamed("top", "_top")
    found = placed.join(above, (F.col("node") == F.col("_node")) & (F.col("top") == F.col("_top")),
                        "left")
    is_centroid = F.coalesce(F.col("node") == F.col("centroid.node"), F.lit(False))
    own = {"top": F.coalesce("part", "top"),
           "below": F.when(is_centroid, F.lit(0)).otherwise(
               F.col("below") - F.coalesce("_below", F.lit(0)))}
    for c in TOTALS:
        own[c] = F.when(is_centroid, F.lit(0)).otherwise(F.col(c))
        own[f"more_{c}"] = F.col(f"more_{c}") + F.coalesce(f"_{c}", F.lit(0))
    return checkpointed(found.select(*(own.get(c, F.col(c)).alias(c) for c in state.columns)))


def _subtree_totals(nodes: DataFrame, steps: DataFrame, limit: int) -> DataFrame:
    """node and the subtree sums of TOTALS, for nodes with those columns and parent_conv_id."""
    state = nodes.select(
        "node", "conv_id", "depth", "parent_conv_id", "below", *TOTALS, _root_key().alias("top"),
        *(F.lit(0).cast("long").alias(f"more_{c}") for c in TOTALS))
    while (split := _split_once(state, steps, limit)) is not None:
        state = split

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        places = {k: i for i, k in enumerate(zip(rows["conv_id"], rows["depth"]))}
        inside = zip(rows["parent_conv_id"], rows["depth"], rows["is_top"])
        parents = [-1 if top else places[conv, depth - 1] for conv, depth, top in inside]
        values = [rows[c].tolist() for c in TOTALS]
        component_totals(parents, rows["below"].tolist(), values)
        sums = {f"n_{c}": v + rows[f"more_{c}"] for c, v in zip(TOTALS, values)}
        return pd.DataFrame({"conv_id": rows["conv_id"], "depth": rows["depth"], **sums})

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None  # a component can go on in the next batch
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = (rows["a"] == rows["a"].iloc[-1]) & (rows["b"] == rows["b"].iloc[-1])
            rest = rows[last]
            if not last.all():
                yield finish(rows[~last])
        if rest is not None:
            yield finish(rest)

    rows = state.select("top.a", "top.b", "conv_id", "depth", "below", *TOTALS,
                        F.coalesce("parent_conv_id", F.lit(0)).alias("parent_conv_id"),
                        *(f"more_{c}" for c in TOTALS), (F.col("node") == F.col("top")).alias("is_top"))
    return rows.repartition("a", "b").sortWithinPartitions("a", "b").mapInPandas(
        solve, "conv_id long, depth long, n_leaves long, n_saved long")


def _end_digests(ends: DataFrame) -> DataFrame:
    """node and the SHA-256 of its ended conversations' ids, ascending and joined by commas.

    Ids are joined by ranges of bounded size first; the digest of a node then reads one range after
    another, so a node where very many conversations end needs no more memory than others.
    """
    lists = ends.groupBy("node", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, total = None, hashlib.sha256()
        for batch in batches:
            done = []
            for a, b, ids in zip(batch["a"], batch["b"], batch["ids"]):
                if node == (a, b):
                    total.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((*node, total.hexdigest()))
                node, total = (a, b), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(*node, total.hexdigest())], columns=["a", "b", "ends_sha256"])

    found = lists.select("node.a", "node.b", "range", "ids").repartition("a", "b")
    return found.sortWithinPartitions("a", "b", "range").mapInPandas(
        digest, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("node"),
                                                             "ends_sha256")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None,
                component_turns: int = COMPONENT_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns of the conversations in ``turns``.

    ``turns`` has conv_id, turn, role and text. Turns go by number, null first; equal numbers by a
    hash of what they say, so repeated rows are turns of their own. Null roles and texts count as
    empty; rows without a conv_id are left out. ``ids`` (conv_id) may name conversations without turns.

    Returns conv_id (the smallest member), depth, parent_conv_id, n_convs (members), n_children,
    n_leaves (childless nodes in the subtree), saved_tokens (words in the subtree that would not be
    stored again) and ends_sha256 (digest of the conversations that end here). Without conversations
    there are no rows.
    """
    steps = checkpointed(_steps(turns))
    every = steps.select("conv_id")
    if ids is not None:
        every = every.union(ids.select("conv_id").where("conv_id IS NOT NULL"))
    every = checkpointed(every.distinct())
    nodes = checkpointed(_nodes(steps, every))
    kids = nodes.groupBy(F.col("parent").alias("_node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("_parent"), F.col("conv_id").alias("parent_conv_id"))
    n_children = F.coalesce("n_children", F.lit(0))
    nodes = checkpointed(
        nodes.join(kids, F.col("node") == F.col("_node"), "left")
        .join(parents, F.col("parent") == F.col("_parent"), "left")
        .select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "below",
                n_children.alias("n_children"), (n_children == 0).cast("long").alias("leaves"),
                ((F.col("n_convs") - 1) * F.col("words")).alias("saved")))
    totals = _subtree_totals(nodes, steps, component_turns)
    silent = every.join(steps.where("depth = 1").select("conv_id"), "conv_id", "left_anti")
    ends = steps.where("depth = length").select("node", "conv_id").union(
        silent.select(_root_key(), "conv_id"))
    return (nodes.join(totals, ["conv_id", "depth"]).join(_end_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("n_saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
