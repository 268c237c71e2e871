import datetime as dt

from pyspark.sql import functions as F

from carepulse.functions import (
    clean, hour_boundaries, parse_date, parse_timestamp, round_ratio, surrogate_key,
)


def one(spark, col, rows, schema="s string"):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(col).collect()]


def test_parse_timestamp_keeps_wall_clock_and_reads_partial_dates(spark):
    rows = [(" 2024-03-05T10:11:12-05:00 ",), ("2024-03-05T10:11:12.250Z",), ("2024-03-05",),
            ("1968",), ("1968-04",), ("2019-02-30",), ("03/05/2024",), ("unknown",), ("",),
            ("  ",), (None,), ("19680412",)]
    got = one(spark, parse_timestamp(F.col("s")), rows)
    assert got == [dt.datetime(2024, 3, 5, 10, 11, 12), dt.datetime(2024, 3, 5, 10, 11, 12, 250000),
                   dt.datetime(2024, 3, 5), dt.datetime(1968, 1, 1), dt.datetime(1968, 4, 1),
                   None, None, None, None, None, None, None]
    assert one(spark, parse_date(F.col("s")), [("2024-03-05T23:59:59+14:00",)]) == [
        dt.date(2024, 3, 5)]


def test_clean(spark):
    assert one(spark, clean(F.col("s")), [(" a ",), ("",), ("   ",), (None,)]) == [
        "a", None, None, None]


def test_hour_boundaries(spark):
    rows = [(dt.datetime(2025, 1, 1, 10, 59), dt.datetime(2025, 1, 1, 11, 1)),
            (dt.datetime(2025, 1, 1, 10, 1), dt.datetime(2025, 1, 1, 10, 59)),
            (dt.datetime(2025, 1, 1, 23, 30), dt.datetime(2025, 1, 2, 0, 10)),
            (dt.datetime(2025, 1, 2, 1, 0), dt.datetime(2025, 1, 1, 23, 0)),
            (dt.datetime(2025, 1, 1, 10, 0), None)]
    got = one(spark, hour_boundaries(F.col("a"), F.col("b")), rows,
              "a timestamp_ntz, b timestamp_ntz")
    assert got == [1, 0, 1, -2, None]


def test_round_ratio_is_exact_half_away_from_zero(spark):
    rows = [(57, 200), (285, 1000), (1, 3), (2, 3), (-1, 8), (0, 5), (5, 0), (None, 2)]
    got = one(spark, round_ratio(F.col("n"), F.col("d"), 2), rows, "n bigint, d bigint")
    assert got == [0.29, 0.29, 0.33, 0.67, -0.13, 0.0, None, None]


def test_surrogate_key_matches_the_published_example(spark):
    got = one(spark, surrogate_key(F.col("a"), F.col("b")), [("p1", "diabetes")],
              "a string, b string")
    assert got == ["25f9ec4ac7e43b69e70d714ae1149a24"]
