"""Monthly product usage per customer, from the product analytics events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse import rules
from carepulse.operators.events import missing_properties

GROUP = ("customer_id", "month")
# Only these properties are parsed; of a repeated key, the last value holds.
PROPERTIES = ("struct<customer_id: string, patient_id: string, cache_hit: variant, "
              "latency_ms: variant>")


def _typed(value: Column, json_types: str, as_type: str) -> Column:
    """The property as ``as_type`` if its JSON value has one of the types, else NULL."""
    return F.when(F.schema_of_variant(value).rlike(f"^({json_types})"),
                  F.try_variant_get(value, "$", as_type))


def customer_usage_report(events: DataFrame) -> DataFrame:
    """Events, patients, queries, cache hits and latency per customer and month.

    Events of undeclared names are left out and an event sent twice counts
    once. ``p95_latency_ms`` is a latency that occurred: the smallest that at
    least 95% of the month's latencies do not exceed.

    One customer can send a third of all events, so the latencies are counted
    per distinct value before they are put in order.
    """
    known = events.where(F.col("event").isin(*rules.EVENT_SCHEMAS)).select(
        "event", "distinct_id", "properties", "sent_at").distinct()
    parsed = known.select(
        "event", F.trunc("sent_at", "month").alias("month"),
        (F.size(missing_properties(F.col("event"), F.col("properties"))) > 0).alias("incomplete"),
        F.from_json("properties", PROPERTIES).alias("p"))
    retrieved = F.col("event") == "patient_record_retrieved"
    queried = F.col("event") == "fhir_query_executed"
    rows = parsed.select(
        "p.customer_id", "month", "incomplete", queried.alias("queried"),
        F.when(retrieved, F.col("p.patient_id")).alias("patient_id"),
        F.when(queried, _typed(F.col("p.cache_hit"), "BOOLEAN", "boolean")).alias("cache_hit"),
        F.when(retrieved, _typed(F.col("p.latency_ms"), "BIGINT|DECIMAL|DOUBLE", "double"))
        .alias("latency_ms"))
    usage = rows.groupBy(*GROUP).agg(
        F.count("*").alias("n_events"), F.count_if("incomplete").alias("n_incomplete"),
        F.count_distinct("patient_id").alias("n_patients"),
        F.count_if("queried").alias("n_queries"),
        F.avg(F.col("cache_hit").cast("int")).alias("cache_hit_rate"))

    values = rows.where(F.col("latency_ms").isNotNull()).groupBy(*GROUP, "latency_ms").agg(
        F.count("*").alias("n"))
    group = Window.partitionBy(*GROUP)
    up_to = F.sum("n").over(group.orderBy("latency_ms"))
    covered = values.select(*GROUP, "latency_ms",
                            (up_to * 100 >= F.sum("n").over(group) * 95).alias("covered"))
    p95 = covered.where("covered").groupBy(*GROUP).agg(
        F.min("latency_ms").alias("p95_latency_ms")).alias("l")
    usage = usage.alias("u")
    same = (F.col("u.customer_id").eqNullSafe(F.col("l.customer_id"))
            & (F.col("u.month") == F.col("l.month")))
    return usage.join(p95, same, "left").select("u.*", "l.p95_latency_ms")
