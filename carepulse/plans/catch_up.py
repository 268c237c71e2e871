"""Catching up on missed days: load, rebuild care gaps and publish scores day by day.

Each day's run writes a folder of its own, named by the day, and its summary
last. A folder without a finished summary is a run that failed: nothing reads
it, and the next call runs that day again. Finished days are never repeated,
so calling this twice or resuming it gives the same tables.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse import schemas
from carepulse.config import DEFAULT, Params
from carepulse.operators import scores
from carepulse.plans import ingest
from carepulse.plans.models import ClinicalModels
from carepulse.sources.tables import TableStore, _FS, read_table

SUMMARY_SCHEMA = ("run_date date, n_loaded bigint, n_rejected bigint, n_raw_rows bigint, "
                  "n_open_gaps bigint, n_scores bigint")


def finished_runs(spark: SparkSession, root: str) -> dict[dt.date, str]:
    """Folder of each finished day under ``root``, in date order."""
    fs = _FS(spark, root)
    runs: dict[dt.date, str] = {}
    for name in sorted(fs.children(root)):
        if fs.exists(f"{root}/{name}/summary/_SUCCESS"):
            runs.setdefault(dt.date.fromisoformat(name[:10]), f"{root}/{name}")
    return runs


def _raw_so_far(spark: SparkSession, location: str, runs: list[str]) -> dict[str, DataFrame]:
    """The raw tables before the first run, and the rows that the runs appended."""
    fs = _FS(spark, runs[0])
    tables = {}
    for name, schema in schemas.RAW.items():
        appended = [p for run in runs if fs.exists(p := ingest.raw_table_path(f"{run}/raw", name))]
        tables[name] = read_table(spark, location, name)
        if appended:
            tables[name] = tables[name].unionByName(spark.read.schema(schema).parquet(*appended))
    return tables


def without_loaded(bundles: DataFrame, loaded: list[str]) -> DataFrame:
    """The bundle rows that the tables at the paths ``loaded`` do not list."""
    delivery = ["bundle_id", "received_at", "patient_id"]
    done = bundles.sparkSession.read.parquet(*loaded).select(*delivery).distinct()
    return bundles.join(done, delivery, "left_anti").select(*bundles.columns)


def run_day(spark: SparkSession, location: str, root: str, day: dt.date,
            earlier: dict[dt.date, str], params: Params = DEFAULT) -> str:
    """Run one day on top of the ``earlier`` ones and return its folder.

    It loads the bundles received until then that no earlier run has a status for, so each is loaded
    once, however late it landed.
    """
    folder = f"{root}/{day.isoformat()}-{uuid.uuid4().hex[:8]}"
    midnight = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
    params = params.with_(as_of=day, run_ts=midnight)

    bundles = read_table(spark, location, "fhir_bundles").where(
        F.to_date("received_at") <= F.lit(day))
    if earlier:
        bundles = without_loaded(bundles, [f"{run}/status" for run in earlier.values()])
    status = ingest.ingest_bundles(bundles, midnight, f"{folder}/raw", f"{folder}/quarantine",
                                   f"{folder}/status")
    loaded = status.agg(F.count_if(F.col("status") == "loaded").alias("loaded"),
                        F.count_if(F.col("status") == "rejected").alias("rejected")).first()

    raw = _raw_so_far(spark, location, [*earlier.values(), folder])
    store = TableStore(spark, f"{folder}/tables")
    gaps = store.publish("care_gaps", ClinicalModels(spark, location, params, raw=raw).care_gaps)

    current = (TableStore(spark, f"{earlier[max(earlier)]}/tables").read("gap_scores") if earlier
               else read_table(spark, location, "gap_scores"))
    batch = read_table(spark, location, "score_batches").where(F.col("run_date") == F.lit(day))
    published = scores.publish_scores(store, current, batch)

    summary = (day, loaded["loaded"], loaded["rejected"], sum(t.count() for t in raw.values()),
               gaps.where("gap_flag").count(), published.count())
    spark.createDataFrame([summary], SUMMARY_SCHEMA).write.parquet(f"{folder}/summary")
    return folder


def catch_up_runs(spark: SparkSession, location: str, root: str, params: Params = DEFAULT
                  ) -> DataFrame:
    """Run every day that has scores and is not finished under ``root``; one row per day.

    Days run in date order, each from the raw, care-gap and score tables that
    the previous one left. A day before the last finished one is an error,
    since the later tables were built without it.
    """
    days = sorted(r[0] for r in read_table(spark, location, "score_batches")
                  .select("run_date").distinct().collect())
    done = finished_runs(spark, root)
    for day in days:
        if day in done:
            continue
        if done and day < max(done):
            raise ValueError(f"{day} is missing, but {max(done)} has been run already")
        done[day] = run_day(spark, location, root, day, done, params)
    if not done:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(*[f"{run}/summary" for run in done.values()])
