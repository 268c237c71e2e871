"""Helpers shared by the document operators: inputs, checkpoints and native array expressions."""

from __future__ import annotations

import json
import tempfile
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACE = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The Parquet table ``table`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def texts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` only; a null text counts as empty."""
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder, with its lineage cut.

    A local session without ``spark.checkpoint.dir`` gets a temporary folder; on a cluster the
    setting is required, since every executor has to reach the files.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        folder = context.getConf().get("spark.checkpoint.dir")
        if folder is None:
            if not context.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="carepulse-checkpoints-")
        context.setCheckpointDir(folder)
    return df.checkpoint()


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` reads it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def constant_array(values: Iterable[float]) -> Column:
    """A constant array of doubles, folded to one literal when the query is planned."""
    return F.from_json(F.lit(json.dumps([float(v) for v in values])), "array<double>")


def words(text: Column) -> Column:
    """The words of ``text``: runs of characters other than white space."""
    return F.array_remove(F.split(text, SPACE), "")


def running_sums(lengths: Column, chunk: int = 256) -> Column:
    """Element i is the sum of the first i elements of ``lengths``, an array of long.

    Sums run within chunks and then over chunks, so arrays of 100,000 elements stay cheap.
    """
    def sums(values: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("total"),
                         F.array().cast("array<long>").alias("before"))
        return F.aggregate(values, start, lambda a, x: F.struct(
            (a["total"] + x).alias("total"),
            F.concat(a["before"], F.array(a["total"])).alias("before")))

    starts = F.when(F.size(lengths) > 0, F.sequence(F.lit(1), F.size(lengths), F.lit(chunk))
                    ).otherwise(F.array().cast("array<int>"))
    parts = F.transform(starts, lambda s: sums(F.slice(lengths, s, chunk)))
    return bind(parts, lambda p: bind(
        sums(F.transform(p, lambda x: x["total"]))["before"],
        lambda offsets: F.flatten(F.transform(p, lambda x, i: F.transform(
            x["before"], lambda b: b + F.get(offsets, i))))))
