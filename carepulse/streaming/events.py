"""Event validation and enrichment as a restart-safe stream.

Each micro-batch writes its validation rows, its enriched events and its
unknown events into folders named by the batch id, with overwrite, so a
replayed batch after a restart replaces its partial output instead of
adding to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse import rules, schemas
from carepulse.operators.events import (
    ENRICHED_COLUMNS, VALIDATION_COLUMNS, enrich_events, validate_events,
)
from carepulse.streaming.bundles import read_stream


def start_event_stream(spark: SparkSession, source_dir: str, sink_root: str, checkpoint: str,
                       run_ts: dt.datetime, glob: str | None = None,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the streaming validation; returns the running ``StreamingQuery``."""
    stream = read_stream(spark, source_dir, schemas.PRODUCT_EVENTS, glob, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        part = f"batch={batch_id}"
        validate_events(batch).write.mode("overwrite").parquet(
            f"{sink_root}/validation/{part}")
        enrich_events(batch, run_ts).write.mode("overwrite").parquet(
            f"{sink_root}/enriched/{part}")
        batch.where(~F.col("event").isin(*rules.EVENT_SCHEMAS)).write.mode("overwrite") \
            .parquet(f"{sink_root}/quarantine/{part}")

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_event_output(spark: SparkSession, sink_root: str, name: str) -> DataFrame:
    """Validation, enriched or quarantine rows over all batches, without the batch column."""
    columns = {"validation": VALIDATION_COLUMNS, "enriched": ENRICHED_COLUMNS,
               "quarantine": tuple(schemas.PRODUCT_EVENTS.fieldNames())}[name]
    return spark.read.parquet(f"{sink_root}/{name}").select(*columns)
