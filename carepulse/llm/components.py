"""Connected components of a table of links, in Spark, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.common import checkpointed


def _fingerprint(edges: DataFrame) -> tuple:
    """The number of distinct links and two hashes over all of them, in any order."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                           F.bit_xor(F.xxhash64("b", "a", F.lit(1)))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is the component's least node.

    Alternates two steps until nothing changes: link each node's larger neighbours to the least
    node near it, then its smaller neighbours likewise. The number of steps grows with the
    logarithm of the longest path, and a node of many links is reduced before it is shuffled.
    """
    edges = checkpointed(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _fingerprint(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            F.col("a").alias("n"), F.least("a", "m").alias("m"))
        large = (both.where("b > a").join(least, F.col("a") == F.col("n"))
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "n")
        small = large.join(least, F.col("a") == F.col("n"))
        new = checkpointed(small.select("a", F.col("m").alias("b")).union(
            small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct())
        edges, before, state = new, state, _fingerprint(new)
        if state == before:
            break
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return found.union(edges.select("b", "b").distinct())
