"""Secret scan: fixed credential patterns, and random-looking tokens found by Markov models.

Two first-order character models are trained on the corpus itself: one on the values that the fixed
patterns match (random strings), one on long alphabetic tokens (ordinary identifiers). A long token
of letters and digits counts as a secret when its log-likelihood ratio between the two is high
enough. All work is in Spark's own expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.common import bind, checkpointed, constant_array, read, running_sums, texts

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
#: Kind and pattern, in the order of the report. A run is matched whole, so a least length in the
#: pattern is the same as dropping short matches.
PATTERNS = (("assign", ASSIGN), ("access", r"AKIA[A-Z0-9]{14,}"), ("hex", r"[0-9a-f]{16,}"))
MIN_VALUE = 12
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
ORDINARY = r"[A-Za-z_-]{16,}"
#: Least log-likelihood ratio, in nats, of a token that is reported as random.
MIN_RATIO = 8.0
CODES = 128
SPAN = "array<struct<start:bigint,end:bigint,rank:int,kind:string,value:string>>"


def _found(text: Column, pattern: str, rank: int, kind: str, group: int = 0) -> Column:
    """Every leftmost match in code points, with the text of ``group`` as its value."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = hits if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))

    def placed(matches: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap).cast("bigint"))
        lengths = F.transform(matches, lambda m: F.length(m).cast("bigint"))
        return bind(gaps, lambda g: bind(
            running_sums(F.zip_with(F.slice(g, 1, F.size(lengths)), lengths, lambda a, b: a + b)),
            lambda before: F.transform(F.arrays_zip(matches.alias("m"), values.alias("v")),
                                       lambda x, i: F.struct(
                (F.get(before, i) + F.get(g, i)).alias("start"),
                (F.get(before, i) + F.get(g, i) + F.length(x["m"])).alias("end"),
                F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), x["v"].alias("value")))))

    return bind(hits, lambda m: F.when(F.size(m) > 0, placed(m).cast(SPAN))
                .otherwise(F.array().cast(SPAN)))


def pattern_spans(documents: DataFrame) -> DataFrame:
    """doc_id, ``base`` (matches of the fixed patterns) and ``tokens`` (long mixed tokens)."""
    text = F.col("text")
    base = [F.filter(_found(text, ASSIGN, 0, "assign", 2),
                     lambda s: F.length(s["value"]) >= MIN_VALUE)]
    base += [_found(text, pattern, rank, kind)
             for rank, (kind, pattern) in enumerate(PATTERNS) if rank]
    tokens = F.filter(_found(text, TOKEN, len(PATTERNS), "random"),
                      lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]"))
    return texts(documents).select("doc_id", F.sort_array(F.concat(*base)).alias("base"),
                                   tokens.alias("tokens"))


def _steps(value: Column) -> Column:
    """The code of each pair of adjacent characters."""
    return bind(F.transform(F.split(value, ""), lambda c: F.ascii(c)), lambda codes: F.transform(
        F.slice(codes, 1, F.greatest(F.size(codes) - 1, F.lit(0))),
        lambda c, i: c * CODES + F.coalesce(F.get(codes, i + 1), F.lit(0))))


def fit_log_ratios(documents: DataFrame, spans: DataFrame) -> list[float]:
    """log P(next | character) under random strings less that under ordinary identifiers.

    Counts cover every matched value and every long alphabetic token. Add-one smoothing gives
    steps that neither model has seen a ratio near 0.
    """
    random = spans.select(F.lit(True).alias("random"), F.explode("base.value").alias("value"))
    plain = texts(documents).select(F.lit(False).alias("random"), F.explode(
        F.regexp_extract_all("text", F.lit(ORDINARY), F.lit(0))).alias("value"))
    counts = (random.union(plain).select("random", F.explode(_steps(F.col("value"))).alias("step"))
              .groupBy("random", "step").count().collect())  # two rows a step at most
    models = {flag: [1] * (CODES * CODES) for flag in (True, False)}
    for row in counts:
        models[row["random"]][row["step"]] += row["count"]
    totals = {flag: [sum(m[c * CODES:(c + 1) * CODES]) for c in range(CODES)]
              for flag, m in models.items()}
    return [math.log(a / totals[True][i // CODES]) - math.log(b / totals[False][i // CODES])
            for i, (a, b) in enumerate(zip(models[True], models[False]))]


def find_secrets(documents: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """doc_id, ``base`` and ``found`` spans (start, end, rank, kind, value) of every document.

    ``found`` holds the base spans and the random-looking tokens that overlap none of them. A null
    or empty text has no spans.
    """
    spans = checkpointed(pattern_spans(documents))
    ratios = constant_array(fit_log_ratios(documents, spans))

    def is_new(token: Column, base: Column) -> Column:
        apart = ~F.exists(base, lambda b: (b["start"] < token["end"]) & (token["start"] < b["end"]))
        ratio = F.aggregate(_steps(token["value"]), F.lit(0.0),
                            lambda total, step: total + F.get(ratios, step))
        return apart & (ratio >= min_ratio)

    added = F.filter("tokens", lambda t: is_new(t, F.col("base")))
    return spans.select("doc_id", "base", F.sort_array(F.concat("base", added)).alias("found"))


def _joined(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern spans, all spans."""
    found = find_secrets(read(spark, folder, "documents"))
    counts = [_count(kind).alias(f"n_{kind}") for kind, _ in PATTERNS]
    return found.select("doc_id", *counts,
                        F.sha2(_joined("base").cast("binary"), 256).alias("base_sha256"),
                        _joined("found").alias("spans"))
