"""From raw documents to training tokens: filter, deduplicate, mix and tokenize.

Each stage takes (spark, docs, folder) and returns a DataFrame; all but the last return the columns
of ``docs``. ``run`` applies them in order to the folder's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm import bpe, exact_dedup, mix_sources, near_dedup, quality_rules
from carepulse.llm.common import checkpointed, read


def _keep(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``kept``; a null doc_id equals another."""
    ids = kept.select(F.col("doc_id").alias("_kept_id"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_kept_id"]), "left_semi")


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, judged against the folder's labelled ones."""
    ratios = quality_rules.fit_log_ratios(
        docs, quality_rules.trusted_ids(read(spark, folder, "labels")))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("_row"), "text")
    judged = quality_rules.judge(rows, ratios, columns=("_row",))
    # Unlike a filter, this is not pushed below the verdict, which would compute it twice.
    return judged.select(F.inline(F.when(F.col("kept"), F.array("_row"))))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of equal texts: the one with the largest doc_id."""
    kept = exact_dedup.find_copies(docs, exact_dedup.second_half()).where("kept")
    kept = checkpointed(kept.groupBy("doc_id").agg(F.count("*").alias("rows")))
    one = _keep(docs, kept)
    if kept.where("rows > 1").limit(1).count():
        return one.dropDuplicates(["doc_id", "text"])
    return one


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate class: the one with the least doc_id."""
    classes = near_dedup.near_duplicate_classes(docs)
    return _keep(docs, classes.where(F.col("doc_id").eqNullSafe(F.col("class_id"))))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that sources approach their target weights; shuffle globally."""
    return mix_sources.replicate(docs, mix_sources.source_rates(docs))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document and the text that they decode to."""
    return bpe.tokenize(docs, bpe.default_vocabulary())


STAGES = [
    ("quality", filter_quality),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each result is written before the next stage."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = checkpointed(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
