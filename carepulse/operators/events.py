"""Product analytics events: schema validation, enrichment and derived events.

Validation and enrichment are per-row JSON expressions, so they run on a
batch table or a stream alike. Properties keep their JSON types: they are
edited as a map of variants, never re-typed as text.
"""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse import rules
from carepulse.functions import iso_text, round_ratio, sha256_hex

log = logging.getLogger(__name__)

VALIDATION_COLUMNS = ("event", "distinct_id", "sent_at", "status", "missing")
ENRICHED_COLUMNS = ("event", "distinct_id", "properties", "sent_at")


def _required(event: Column) -> Column:
    """The declared required properties of the event, in order; NULL for unknown names."""
    expr = None
    for name, props in rules.EVENT_SCHEMAS.items():
        value = F.array(*[F.lit(p) for p in props])
        expr = F.when(event == name, value) if expr is None else expr.when(event == name, value)
    return expr


def property_keys(properties: Column) -> Column:
    """Top-level keys of the properties object; empty when it is not a JSON object."""
    return F.coalesce(F.json_object_keys(properties), F.array().cast("array<string>"))


def missing_properties(event: Column, properties: Column) -> Column:
    """Required properties that the event lacks, in declared order; NULL for unknown names."""
    keys = property_keys(properties)
    return F.filter(_required(event), lambda k: ~F.array_contains(keys, k))


def validate_events(events: DataFrame, strict: bool = False) -> DataFrame:
    """Missing required properties per event; a key holding JSON null is present.

    ``status`` is ``unknown_event`` for undeclared names, ``valid`` or
    ``missing_properties`` otherwise. With ``strict`` the job fails on the
    first event with missing properties.
    """
    missing = missing_properties(F.col("event"), F.col("properties"))
    status = (F.when(missing.isNull(), "unknown_event")
              .when(F.size(missing) == 0, "valid")
              .otherwise("missing_properties"))
    if strict:
        # The failure is part of the status value, so no projection can prune it away.
        fail = F.raise_error(F.concat(F.lit("event with missing properties: "),
                                      F.col("event"), F.lit(" "), F.array_join(missing, ",")))
        status = F.when(status == "missing_properties", fail).otherwise(status)
    return events.select("event", "distinct_id", "sent_at", status.alias("status"),
                         missing.alias("missing"))


def log_missing_properties(events: DataFrame) -> dict[str, int]:
    """Log and return how many events of each name lack required properties.

    The warnings name the properties: one line per event name and set of them.
    """
    found = validate_events(events).where(F.col("status") == "missing_properties")
    counts: dict[str, int] = {}
    for r in found.groupBy("event", "missing").count().orderBy("event", "missing").collect():
        log.warning("%d events %s lack %s", r["count"], r["event"], ", ".join(r["missing"]))
        counts[r["event"]] = counts.get(r["event"], 0) + r["count"]
    return counts


def _last_values(properties: Column) -> Column:
    """The map with one entry per key, the last one winning as in most JSON readers."""
    keys = F.map_keys(properties)
    return F.map_from_entries(F.filter(
        F.map_entries(properties),
        lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["key"])))


def enrich_events(events: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Known events stamped with the schema version and tracking time, distinct id resolved.

    Events with missing properties are kept. The distinct id is the given
    non-empty id, else the ``customer_id`` property as text (NULL when it is
    JSON null), else ``unknown`` when that key is absent.
    """
    known = events.where(F.col("event").isin(*rules.EVENT_SCHEMAS))
    props = _last_values(F.from_json(F.col("properties"), "map<string, variant>"))
    stamps = {"_schema_version": rules.EVENT_SCHEMA_VERSION, "_tracked_at": iso_text(run_ts)}
    kept = F.map_filter(props, lambda k, v: ~k.isin(*stamps))
    added = F.create_map(*[x for k, v in stamps.items()
                           for x in (F.lit(k), F.parse_json(F.lit(json.dumps(v))))])
    properties = F.to_json(F.map_concat(
        F.coalesce(kept, F.create_map().cast("map<string, variant>")), added))
    given = F.col("distinct_id")
    has_customer = F.array_contains(property_keys(F.col("properties")), "customer_id")
    customer = F.get_json_object(F.col("properties"), "$.customer_id")
    distinct_id = (F.when(given.isNotNull() & (given != ""), given)
                   .when(has_customer, customer)
                   .otherwise(F.lit("unknown")))
    return known.select("event", distinct_id.alias("distinct_id"),
                        properties.alias("properties"), "sent_at")


def consolidation_events(before: DataFrame, after: DataFrame, customer_id: str) -> DataFrame:
    """One ``document_consolidated`` event per patient with staged conditions."""
    source = before.groupBy("patient_id").agg(F.count(F.lit(1)).alias("source_count"))
    final = after.groupBy("patient_id").agg(F.count(F.lit(1)).alias("final_count"))
    joined = source.join(final, "patient_id", "left").select(
        "patient_id", "source_count",
        F.coalesce("final_count", F.lit(0)).cast("bigint").alias("final_count"))
    removed = F.col("source_count") - F.col("final_count")
    return joined.select(
        F.lit("document_consolidated").alias("event"), F.lit(customer_id).alias("distinct_id"),
        "patient_id", F.lit(customer_id).alias("customer_id"), "source_count",
        removed.alias("dedup_removed"), "final_count",
        round_ratio(removed, F.col("source_count"), 3).alias("dedup_rate"))


def care_gap_events(scores: DataFrame, gaps: DataFrame, customer_id: str) -> DataFrame:
    """One ``care_gap_flagged`` event per flagged score with a care gap; the patient is hashed."""
    flagged = scores.where(F.col("high_risk_flag")).select(
        "patient_id", "condition_type", "gap_risk_score")
    g = gaps.select("patient_id", "condition_type", "days_since_gap_obs", "gap_loinc_code",
                    "risk_tier")
    joined = flagged.join(g, ["patient_id", "condition_type"])
    return joined.select(
        F.lit("care_gap_flagged").alias("event"), F.lit(customer_id).alias("distinct_id"),
        sha256_hex(F.col("patient_id")).alias("patient_hash"),
        F.lit(customer_id).alias("customer_id"), "condition_type",
        F.col("days_since_gap_obs").alias("days_since_obs"),
        F.col("gap_loinc_code").alias("gap_type"), "risk_tier",
        F.col("gap_risk_score").alias("ml_risk_score"))
