"""The bundle load as a restart-safe stream.

Bundles are read from a landing folder as a file stream with a declared
schema. Each micro-batch runs the batch load into folders named by the
batch id, written with overwrite: when a stopped query restarts, Spark
replays the unfinished batch under the same id and its output replaces the
partial one, so every bundle row is loaded exactly once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from carepulse import schemas
from carepulse.plans.ingest import INGEST_COLUMNS, ingest_bundles

OUTPUTS = ("status", "quarantine", "patients", "conditions", "observations", "encounters",
           "medication_requests")


def read_stream(spark: SparkSession, source_dir: str, schema, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    # Deliveries land as files or as folders of files; look inside folders too.
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_bundle_stream(spark: SparkSession, source_dir: str, sink_root: str, checkpoint: str,
                        run_ts: dt.datetime, glob: str | None = None,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the streaming load; returns the running ``StreamingQuery``."""
    stream = read_stream(spark, source_dir, schemas.FHIR_BUNDLES, glob, max_files_per_trigger)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        part = f"batch={batch_id}"
        ingest_bundles(batch, run_ts, f"{sink_root}/raw", f"{sink_root}/quarantine/{part}",
                       f"{sink_root}/status/{part}", mode="overwrite", batch=part)

    writer = (stream.writeStream.foreachBatch(load_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_stream_output(spark: SparkSession, sink_root: str, name: str) -> DataFrame:
    """One output of the streaming load across all batches, without the batch column."""
    if name == "status":
        return spark.read.parquet(f"{sink_root}/status").select(*INGEST_COLUMNS)
    if name == "quarantine":
        return spark.read.schema(schemas.FHIR_BUNDLES).parquet(f"{sink_root}/quarantine")
    if name not in schemas.RAW:
        raise ValueError(f"unknown output {name}; expected one of {OUTPUTS}")
    path = f"{sink_root}/raw/{name}"
    return spark.read.schema(schemas.RAW[name]).parquet(path)
