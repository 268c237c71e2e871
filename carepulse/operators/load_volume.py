"""Unusual daily row counts of the raw tables, the sign of a failed or repeated load."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions import parse_date

DAYS_BEFORE = 7
DEVIATIONS = 3


def row_count_anomalies(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per raw table and ingestion day, against the seven days before.

    Every table has every day from the first to the last day of any table,
    so a day on which nothing arrived shows as 0. A day is an anomaly when
    its count is more than three sample standard deviations from the mean of
    the seven counts before it; the first seven days have no such mean. Rows
    whose ingestion time does not parse are counted in a row without a day.

    Only the daily counts, one row per table and day, are joined and ordered.
    """
    counts = reduce(DataFrame.unionByName, [
        df.groupBy(parse_date("_ingested_at").alias("day")).agg(F.count("*").alias("n"))
        .select(F.lit(name).alias("table_name"), "day", "n") for name, df in raw.items()])
    days = counts.agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("day"))
    calendar = days.select(F.explode(F.array(*map(F.lit, raw))).alias("table_name"), "day")
    daily = calendar.join(counts, ["table_name", "day"], "left").select(
        "table_name", "day", F.coalesce("n", F.lit(0)).alias("n_rows"))

    before = Window.partitionBy("table_name").orderBy("day").rowsBetween(-DAYS_BEFORE, -1)
    n = F.col("n_rows").cast("decimal(18,0)")
    sums = daily.select("*", F.count("*").over(before).alias("days"),
                        F.sum(n).over(before).cast("decimal(18,0)").alias("total"),
                        F.sum(n * n).over(before).cast("decimal(35,0)").alias("squares"))
    # |n - mean| > 3 * deviation, squared and multiplied out to whole numbers, so that a count
    # exactly at the limit is not taken for an anomaly by rounding.
    distance = (n * DAYS_BEFORE - F.col("total")).cast("decimal(18,0)")
    spread = F.col("squares") * DAYS_BEFORE - F.col("total") * F.col("total")
    is_anomaly = (distance * distance * (DAYS_BEFORE - 1)
                  > spread * (DEVIATIONS ** 2 * DAYS_BEFORE))
    full = F.col("days") == DAYS_BEFORE
    judged = sums.select(
        "table_name", "day", "n_rows",
        F.when(full, F.col("total").cast("double") / DAYS_BEFORE).alias("expected_rows"),
        F.when(full, is_anomaly).alias("is_anomaly"))
    undated = counts.where(F.col("day").isNull()).select(
        "table_name", "day", F.col("n").alias("n_rows"),
        F.lit(None).cast("double").alias("expected_rows"),
        F.lit(None).cast("boolean").alias("is_anomaly"))
    return judged.unionByName(undated)
