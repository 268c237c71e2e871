"""Bundle ingestion: the daily load, the scoped load and the JSON export.

The load never stops on a bad bundle: readability is a per-row test, and
unreadable rows are written to a quarantine table with their text. The
exploded resources are kept once and routed to the five flatteners, each of
which appends to its raw table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from carepulse import rules
from carepulse.sources import bundles as B
from carepulse.sources.flatten import FLATTENERS

INGEST_COLUMNS = ("bundle_id", "patient_id", "received_at", "status", "n_patient",
                  "n_condition", "n_observation", "n_encounter", "n_medication_request")


def ingest_status(opened: DataFrame) -> DataFrame:
    """One row per parsed bundle row: loaded or rejected, and its resources by type."""
    counts = B.type_counts(F.col("entries"))
    return opened.select(
        "bundle_id", "patient_id", "received_at",
        F.when(F.col("entries").isNotNull(), "loaded").otherwise("rejected").alias("status"),
        *[c.alias(n) for c, n in zip(counts, INGEST_COLUMNS[4:])])


def flatten_all(resources: DataFrame, run_ts: dt.datetime,
                types: Iterable[str] = rules.RESOURCE_TYPES) -> dict[str, DataFrame]:
    """Raw-table rows of each kept type, keyed by raw table name."""
    return {FLATTENERS[t][0]: FLATTENERS[t][1](resources, run_ts) for t in types}


def raw_table_path(raw_root: str, table: str, batch: str | None = None) -> str:
    """Folder of one raw table under ``raw_root``, or of one batch of it."""
    return f"{raw_root}/{table}" + (f"/{batch}" if batch else "")


def append_raw(rows: dict[str, DataFrame], raw_root: str, mode: str = "append",
               batch: str | None = None) -> dict[str, int]:
    """Append each non-empty table's rows to its raw table; returns rows written.

    An empty table is skipped after a first-row probe. The rows of the
    others are counted by an observation on the write itself, so each
    resource is flattened once rather than once to count and once to write.
    """
    written = {}
    for table, df in rows.items():
        if df.isEmpty():
            written[table] = 0
            continue
        seen = Observation(f"appended_{table}")
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(
            raw_table_path(raw_root, table, batch))
        written[table] = int(seen.get["rows"])
    return written


def ingest_bundles(bundles: DataFrame, run_ts: dt.datetime, raw_root: str, quarantine_path: str,
                   status_path: str, mode: str = "append", batch: str | None = None) -> DataFrame:
    """Load landed bundles into the raw tables and quarantine unreadable ones.

    Each bundle is parsed once; the raw rows, the quarantine and the status rows all come from that.
    The status rows are written last and returned. ``mode`` is ``append`` for the daily
    load; the streaming load uses ``overwrite`` on a per-batch folder
    ``batch`` inside each raw table.
    """
    opened = B.open_bundles(bundles).persist(StorageLevel.MEMORY_AND_DISK)
    resources = B.explode_entries(opened).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        opened.where("entries IS NULL").drop("entries").write.mode(mode).parquet(quarantine_path)
        append_raw(flatten_all(resources, run_ts), raw_root, mode, batch)
        ingest_status(opened).write.mode(mode).parquet(status_path)
    finally:
        resources.unpersist()
        opened.unpersist()
    return bundles.sparkSession.read.parquet(status_path)


def ingest_requested_patients(bundles: DataFrame, patient_list: DataFrame,
                              run_ts: dt.datetime, raw_root: str, quarantine_path: str,
                              types: Iterable[str] = rules.RESOURCE_TYPES,
                              date_from: dt.date | None = None, date_to: dt.date | None = None,
                              dry_run: bool = False) -> DataFrame:
    """Load only the requested patients' resources of chosen types and dates.

    One row per resource type with at least one matching resource: how many
    matched and how many rows were appended (0 on a dry run, which writes nothing).
    """
    types = tuple(types)
    opened = B.open_bundles(bundles).persist(StorageLevel.MEMORY_AND_DISK)
    scoped = B.scope_resources(B.explode_entries(opened, types), patient_list, types,
                               date_from, date_to).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not dry_run:
            opened.where("entries IS NULL").drop("entries").write.mode("append").parquet(
                quarantine_path)
        counts = {r["resource_type"]: r["n"] for r in
                  scoped.groupBy("resource_type").agg(F.count(F.lit(1)).alias("n")).collect()}
        present = [t for t in types if counts.get(t)]
        appended = {t: 0 for t in present}
        if not dry_run:
            written = append_raw(flatten_all(scoped, run_ts, present), raw_root)
            appended = {t: written[FLATTENERS[t][0]] for t in present}
    finally:
        scoped.unpersist()
        opened.unpersist()
    spark = bundles.sparkSession
    rows = [(t, int(counts[t]), int(appended[t])) for t in present]
    return spark.createDataFrame(rows, "resource_type string, n_resources bigint, appended bigint")


def export_resources_json(resources: DataFrame, path: str) -> DataFrame:
    """Write each resource as one JSON line under ``<path>/resource_type=<type>/``.

    The run's earlier output at ``path`` is replaced. Returns lines written
    per type, counted from the files written.
    """
    resources.select("resource_type", "resource").write.mode("overwrite") \
        .partitionBy("resource_type").text(path)
    spark = resources.sparkSession
    written = spark.read.text(path)
    return written.groupBy("resource_type").agg(F.count(F.lit(1)).alias("n_written"))
