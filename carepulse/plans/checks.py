"""Running the data checks after a build and blocking scoring on failure."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators import quality


def run_checks(models: Mapping[str, DataFrame],
               raw_encounters: DataFrame | Callable[[], DataFrame], store_path: str) -> DataFrame:
    """Run all 33 checks, store failing rows at ``store_path``, return one row per check.

    The failing rows of all checks are written in one job. If that fails,
    each check is run on its own, and one that still cannot run is reported
    failed with ``n_failures`` NULL. ``models`` may build a model when it is first read, and
    ``raw_encounters`` may be a function: what fails there fails the checks that need it.
    """
    spark = SparkSession.getActiveSession()
    failures_path = f"{store_path}/failures"
    try:
        quality.failing_rows(models, _table(raw_encounters)).write.mode("overwrite").parquet(
            failures_path)
        return quality.summarize_checks(spark.read.parquet(failures_path))
    except Exception:  # find which checks cannot run; the others still report
        return _one_by_one(models, raw_encounters, failures_path)


def _table(source: DataFrame | Callable[[], DataFrame]) -> DataFrame:
    return source() if callable(source) else source


def _one_by_one(models, raw_encounters, failures_path) -> DataFrame:
    spark = SparkSession.getActiveSession()
    rows = {}
    checks = quality.single_checks(models, lambda: _table(raw_encounters))
    for i, (cid, check) in enumerate(zip(quality.all_check_ids(), checks, strict=True)):
        path = f"{failures_path}/check={i}"
        try:
            check().write.mode("overwrite").parquet(path)
            rows[cid] = spark.read.parquet(path).agg(F.coalesce(F.sum("n_rows"), F.lit(0))
                                                     ).first()[0]
        except Exception:  # this check cannot run: it counts as failed
            rows[cid] = None
    out = []
    for cid in quality.all_check_ids():
        n = rows.get(cid, 0)
        out.append((cid, n, n == 0 if n is not None else False))
    everything = all(p for _, _, p in out)
    return spark.createDataFrame([(c, n, p, everything) for c, n, p in out],
                                 "check_id string, n_failures bigint, passed boolean, "
                                 "all_passed boolean")
