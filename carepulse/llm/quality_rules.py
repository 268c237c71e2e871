"""Quality rules: heuristics on words, lines and symbols, then a hashed n-gram likelihood ratio.

The ratio compares how likely a document's words and word pairs are under trusted documents and
under the whole corpus. Both are multinomials over hash buckets with add-one smoothing. Its mean
over the document's n-grams is compared with a fixed threshold, so the verdict of a document
does not depend on chance or on its length. All work is in Spark's own expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.common import bind, constant_array, read, words

BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
TRUSTED_ROWS = 20_000
THRESHOLD = -0.06
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = r"[#*$%&|<>]"
#: Bits that hold a word's place beside its hash. Texts of more words take the slower comparison.
PLACE = (1 << 24) - 1


def _pairs(hashes: Column) -> Column:
    """A hash of each pair of adjacent words."""
    return bind(hashes, lambda own: F.transform(
        F.slice(own, 1, F.greatest(F.size(own) - 1, F.lit(0))),
        lambda h, i: F.xxhash64(h, F.get(own, i + 1))))


def _bucket(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BUCKET_BITS).cast("int")


def _repeated_words(hashes: Column) -> Column:
    """Words inside three-word windows that occur twice or more, the first one included."""
    windows = bind(hashes, lambda own: F.transform(
        F.slice(own, 1, F.greatest(F.size(own) - 2, F.lit(0))),
        lambda h, i: F.xxhash64(h, F.get(own, i + 1), F.get(own, i + 2))))

    def repeated(ordered: Column, same: Callable[[Column, Column], Column]) -> Column:
        """The elements of a sorted array that equal a neighbour."""
        return bind(ordered, lambda o: F.filter(
            o, lambda w, i: same(w, F.get(o, i - 1)) | same(w, F.get(o, i + 1))))

    def covered(found: Column) -> Column:
        # Most windows are ruled out by a sort of plain longs, the fast path: 40 bits of the hash
        # above 24 bits of the place. Those that are left are compared by the whole hash.
        packed = F.sort_array(F.transform(found, lambda h, i: h.bitwiseAND(F.lit(~PLACE))
                                          .bitwiseOR(i.cast("long"))))
        alike = F.transform(repeated(packed, lambda a, b: a.bitwiseXOR(b).bitwiseAND(
            F.lit(~PLACE)) == 0), lambda w: w.bitwiseAND(F.lit(PLACE)))
        candidates = F.when(F.size(found) <= PLACE, alike).otherwise(
            F.transform(found, lambda h, i: i.cast("long")))
        whole = F.sort_array(F.transform(candidates, lambda at: F.struct(
            F.get(found, at.cast("int")).alias("h"), at.alias("at"))))
        places = F.sort_array(F.transform(repeated(whole, lambda a, b: a["h"] == b["h"]),
                                          lambda w: w["at"]))
        return bind(places, lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(
                F.lit(3).cast("long"), F.coalesce(F.get(p, i + 1) - at, F.lit(3).cast("long")))),
            F.lit(0).cast("long"), lambda total, x: total + x))

    return bind(windows, lambda found: F.when(
        F.size(F.array_distinct(found)) < F.size(found), covered(found))
        .otherwise(F.lit(0).cast("long")))


def _hashed(documents: DataFrame, *columns: str) -> DataFrame:
    """``documents`` with their word lists and word hashes."""
    listed = documents.select(*columns, F.coalesce("text", F.lit("")).alias("_text"))
    split = listed.withColumn("_words", words(F.col("_text")))
    return split.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))


def trusted_ids(labels: DataFrame, rows: int = TRUSTED_ROWS) -> DataFrame:
    """Up to ``rows`` documents labelled good and not toxic, chosen by a hash of their id."""
    good = labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
                        & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def fit_log_ratios(documents: DataFrame, trusted: DataFrame) -> list[float]:
    """Log ratio of each hash bucket's probability in trusted documents and in all documents.

    ``trusted`` holds at most TRUSTED_ROWS ids, so it is broadcast. The n-grams of every document
    are counted. Without trusted documents all ratios are 0, which keeps every document.
    """
    marks = trusted.select(F.col("doc_id").alias("_id"), F.lit(1).alias("_trusted"))
    grams = _hashed(documents, "doc_id").join(F.broadcast(marks), F.col("doc_id") == F.col("_id"),
                                              "left")
    counts = (grams.select("_trusted", F.explode(F.concat("_hashes", _pairs(F.col("_hashes"))))
                           .alias("gram")).groupBy(_bucket(F.col("gram")).alias("bucket"))
              .agg(F.count("*").alias("all"), F.count("_trusted").alias("good")))
    everywhere, good = [0] * BUCKETS, [0] * BUCKETS
    for row in counts.collect():  # one row per bucket at most
        everywhere[row["bucket"]], good[row["bucket"]] = row["all"], row["good"]
    if not any(good):
        return [0.0] * BUCKETS
    n_all, n_good = sum(everywhere) + BUCKETS, sum(good) + BUCKETS
    return [math.log((g + 1) / n_good) - math.log((a + 1) / n_all)
            for a, g in zip(everywhere, good)]


def judge(documents: DataFrame, log_ratios: list[float], threshold: float = THRESHOLD,
          columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Counts and verdict of every document, beside its ``columns``.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, score (the mean
    log ratio; 0 without words) and kept. A null text counts as empty and fails for its length.
    """
    hashed = _hashed(documents, *columns)
    text, found, hashes = F.col("_text"), F.col("_words"), F.col("_hashes")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    ratios = constant_array(log_ratios)

    def ratio_sum(grams: Column) -> Column:
        return F.aggregate(grams, F.lit(0.0), lambda total, g: total + F.get(ratios, _bucket(g)))

    score = ((ratio_sum(hashes) + ratio_sum(_pairs(hashes)))
             / F.greatest(2 * F.size(hashes) - 1, F.lit(1)))
    counted = hashed.select(
        *columns,
        F.size(found).cast("long").alias("n_words"),
        F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")
        .alias("n_dup_lines"),
        _repeated_words(hashes).alias("n_repeat_words"),
        score.alias("score"))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (counted.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold)))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document of the folder, judged against its labelled documents."""
    documents = read(spark, folder, "documents")
    ratios = fit_log_ratios(documents, trusted_ids(read(spark, folder, "labels")))
    return judge(documents, ratios).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "score")
