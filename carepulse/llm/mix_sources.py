"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the corpus over its present share,
by text length. Every document draws its number of copies from the Poisson distribution of that
rate by inverting the distribution at a hash of its doc_id, so a rerun gives the same copies. The
copies are then shuffled globally by another hash. All work is in Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.common import bind, read

SEED = 20_260_701
#: Without given weights, a source's target weight is its size to this power.
FLATTEN = 0.5
#: A rate above this is drawn as a sum of independent parts, so exp(-rate) keeps its precision.
MAX_RATE = 16.0
#: Up to this many sources, their rates are broadcast; beyond it Spark plans the join by size.
BROADCAST_SOURCES = 10_000


def _uniform(*keys: Column | str) -> Column:
    """A number in (0, 1) from a hash of ``keys``."""
    return (F.xxhash64(*keys).bitwiseAND(F.lit((1 << 52) - 1)) + F.lit(0.5)) / F.lit(float(1 << 52))


def _distribution(rate: Column) -> Column:
    """Poisson probabilities P(X <= k) for k = 0, 1, ... to beyond the precision of a double."""
    start = F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("sums"))
    last = F.ceil(rate + 12 * F.sqrt(rate) + 24).cast("int")
    return F.aggregate(F.sequence(F.lit(1), last), start, lambda a, k: F.struct(
        (a["p"] * rate / k).alias("p"),
        F.concat(a["sums"], F.array(F.element_at(a["sums"], -1) + a["p"] * rate / k))
        .alias("sums")))["sums"]


def source_rates(documents: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """Per source: its number of parts and the distribution of the copies in each part.

    ``weights`` (source, weight) are relative target shares; sources it lacks get weight 0. Null
    is a source of its own. The total text length stays the same on average.
    """
    size = F.length(F.coalesce("text", F.lit(""))) + 1
    sizes = documents.groupBy("source").agg(F.sum(size).cast("double").alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(FLATTEN)))
    else:
        given = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double"))
        sizes = (sizes.join(given, F.col("source").eqNullSafe(F.col("_source")), "left")
                 .drop("_source").fillna(0.0, ["weight"]))
    total = sizes.agg(F.sum("size"), F.sum("weight")).first()
    scale = (total[0] or 0.0) / (total[1] or 1.0)
    rate = F.col("weight") * F.lit(scale) / F.col("size")
    parts = F.greatest(F.ceil(rate / MAX_RATE), F.lit(1)).cast("int")
    return (sizes.select("source", rate.alias("rate"), parts.alias("parts"))
            .withColumn("sums", _distribution(F.col("rate") / F.col("parts"))))


def replicate(documents: DataFrame, rates: DataFrame, seed: int = SEED,
              copy_column: str | None = None) -> DataFrame:
    """Every document as often as its draw at the ``source_rates`` says, in a global random order.

    The columns of ``documents`` are returned, with the number of the copy, from 1, in
    ``copy_column`` if that is given. Documents that draw no copy are left out.
    """
    rates = rates.select(F.struct("source", "parts", "sums").alias("_mix")).cache()
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    rows = documents.select(F.struct(*(documents[c] for c in documents.columns)).alias("_row"))
    joined = rows.join(rates, F.col("_row.source").eqNullSafe(F.col("_mix.source")))
    draws = F.aggregate(
        F.sequence(F.lit(1), F.col("_mix.parts")), F.lit(0), lambda total, part: total + bind(
            _uniform(F.lit(seed), F.col("_row.doc_id"), part),
            lambda u: F.size(F.filter(F.col("_mix.sums"), lambda s: s < u))))
    copies = joined.select("_row", draws.alias("_copies")).where("_copies > 0").select(
        "_row", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    order = F.xxhash64(F.lit(seed + 1), F.col("_row.doc_id"), F.col("_copy"))
    extra = [F.col("_copy").alias(copy_column)] if copy_column else []
    return copies.orderBy(order, "_row.doc_id", "_copy").select("_row.*", *extra)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The mixed order of all documents: doc_id, source and the number of the copy."""
    documents = read(spark, folder, "documents")
    return replicate(documents.select("doc_id", "source"), source_rates(documents),
                     copy_column="copy")
