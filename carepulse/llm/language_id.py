"""Language identification: multinomial naive Bayes over hashed character trigrams.

Training counts every trigram of every labelled document by language and hash bucket. The matrix of
log-probabilities is broadcast, and numpy scores all texts of a batch at once: one lookup per
trigram, summed by document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.common import read, texts

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
UNKNOWN = "und"
#: The matrix is broadcast, so a column of languages with more values than this is an error.
MAX_LANGUAGES = 1000
RUN_CHARS = 1 << 18


def trigram_buckets(values: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash bucket of each trigram of the texts, and the number of trigrams of each text.

    Texts are padded with a space on both sides, so a text of n characters in lower case has
    n trigrams.
    """
    values = [v.lower() for v in values]  # this can change a text's length
    lengths = np.array([len(v) for v in values], np.int64)
    joined = " " + "  ".join(values) + " "
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    mixed = (codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77)
             ^ codes[2:] * np.uint32(0xC2B2AE3D))
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    buckets = (mixed >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)
    # Two trigrams between neighbouring texts belong to neither.
    inside = np.ones(len(buckets), bool)
    between = np.cumsum(lengths + 2)[:-1] - 2
    inside[between] = inside[between + 1] = False
    return buckets[inside], lengths


def _runs(values: list[str]) -> Iterator[list[str]]:
    """Neighbouring texts of about RUN_CHARS characters together."""
    run, total = [], 0
    for value in values:
        run.append(value)
        total += len(value)
        if total >= RUN_CHARS:
            yield run
            run, total = [], 0
    if run:
        yield run


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their matrix of log-probabilities, from all rows with a ``lang``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for rows in batches:
            for lang, own in rows.groupby("lang")["text"]:
                total = sums.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for run in _runs(own.tolist()):
                    total += np.bincount(trigram_buckets(run)[0], minlength=BUCKETS)
        for lang, total in sums.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": total[used]})

    rows = labelled.where(F.col("lang").isNotNull())
    rows = rows.select("lang", F.coalesce("text", F.lit("")).alias("text"))
    counts = (rows.mapInPandas(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    found = (counts.groupBy("lang").agg(F.collect_list(F.struct("bucket", "n")).alias("counts"))
             .limit(MAX_LANGUAGES + 1).collect())
    if len(found) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    found.sort(key=lambda r: r["lang"])
    matrix = np.ones((BUCKETS, len(found)))
    for i, row in enumerate(found):
        used = np.array(row["counts"], np.int64).reshape(-1, 2)
        matrix[used[:, 0], i] += used[:, 1]
    return [r["lang"] for r in found], np.log(matrix / matrix.sum(axis=0)).astype(np.float32)


def predict(documents: DataFrame, languages: list[str], matrix: np.ndarray) -> DataFrame:
    """doc_id, lang_pred and score (the posterior of that language) of every document.

    A null text, a text without letters or a model without languages gives ``und`` and score 0.
    All languages are equally likely beforehand; a tie goes to the first in order.
    """
    model = documents.sparkSession.sparkContext.broadcast((np.array(languages, object), matrix))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, table = model.value
        for rows in batches:
            texts_, best, top = rows["text"].tolist(), [], []
            for run in _runs(texts_):
                buckets, lengths = trigram_buckets(run)
                sums = np.zeros((len(run), len(names)))
                full = np.flatnonzero(lengths)
                if len(full) and len(names):
                    starts = (np.cumsum(lengths) - lengths)[full]
                    for k in range(len(names)):
                        sums[full, k] = np.add.reduceat(table[buckets, k], starts,
                                                        dtype=np.float64)
                    best.append(sums.argmax(axis=1))
                    top.append(1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1))
                else:
                    best.append(np.zeros(len(run), np.int64))
                    top.append(np.zeros(len(run)))
            out = pd.DataFrame({"doc_id": rows["doc_id"]})
            best, top = np.concatenate(best), np.concatenate(top)
            known = rows["lettered"].to_numpy(bool) & (len(names) > 0)
            out["lang_pred"] = np.where(known, names[best] if len(names) else UNKNOWN, UNKNOWN)
            out["score"] = np.where(known, top, 0.0)
            yield out

    lettered = texts(documents).withColumn("lettered", F.col("text").rlike(r"\p{L}"))
    return lettered.mapInPandas(score, "doc_id long, lang_pred string, score double")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones."""
    documents = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    names, matrix = train(documents.where(~held_out).select("text", "lang"))
    return predict(documents, names, matrix).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
