import datetime as dt
import json
import os

from carepulse import schemas
from carepulse.sources.bundles import open_bundles
from carepulse.plans import ingest
from carepulse.streaming import bundles as bundle_stream
from carepulse.streaming import events as event_stream
from carepulse.operators import events as event_ops

RUN_TS = dt.datetime(2026, 7, 1, 6, 0)


def land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def bundle_rows(start):
    # Made-up bundles; the last one is an HTML error page.
    rows = []
    for i in range(start, start + 3):
        text = json.dumps({"entry": [{"resource": {"resourceType": "Patient", "id": f"p{i}"}},
                                     {"resource": {"resourceType": "Observation", "id": f"o{i}",
                                                   "subject": {"reference": f"Patient/p{i}"}}}]})
        rows.append((f"b{i}", f"p{i}", "test", dt.datetime(2026, 6, 1, i), text))
    rows.append((f"bad{start}", "px", "test", dt.datetime(2026, 6, 2), "<html>503</html>"))
    return rows


def test_bundle_stream_restarts_without_loss_or_repeats(spark, scratch):
    landing, sink, cp = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/cp"
    os.makedirs(landing)
    land(spark, bundle_rows(0), schemas.FHIR_BUNDLES, landing, "part-a")
    bundle_stream.start_bundle_stream(spark, landing, sink, cp, RUN_TS,
                                      max_files_per_trigger=1).awaitTermination()
    land(spark, bundle_rows(10), schemas.FHIR_BUNDLES, landing, "part-b")
    # A restart with the same checkpoint picks up only the new file.
    bundle_stream.start_bundle_stream(spark, landing, sink, cp, RUN_TS,
                                      max_files_per_trigger=1).awaitTermination()
    bundle_stream.start_bundle_stream(spark, landing, sink, cp, RUN_TS).awaitTermination()
    status = bundle_stream.read_stream_output(spark, sink, "status")
    everything = spark.read.schema(schemas.FHIR_BUNDLES).parquet(f"{landing}/*")
    batch = ingest.ingest_status(open_bundles(everything))
    assert sorted(map(tuple, status.collect())) == sorted(map(tuple, batch.collect()))
    patients = bundle_stream.read_stream_output(spark, sink, "patients")
    assert sorted(r.patient_id for r in patients.collect()) == [
        "p0", "p1", "p10", "p11", "p12", "p2"]
    quarantined = bundle_stream.read_stream_output(spark, sink, "quarantine")
    assert sorted(r.bundle_id for r in quarantined.collect()) == ["bad0", "bad10"]


def test_event_stream_matches_batch(spark, scratch):
    landing, sink, cp = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/cp"
    os.makedirs(landing)
    rows = [("dashboard_viewed", f"u{i}", json.dumps({"customer_id": "c"}),
             dt.datetime(2026, 6, 1, i)) for i in range(4)] + [
        ("page_view", "u9", "{}", dt.datetime(2026, 6, 2))]
    land(spark, rows[:2], schemas.PRODUCT_EVENTS, landing, "a")
    event_stream.start_event_stream(spark, landing, sink, cp, RUN_TS).awaitTermination()
    land(spark, rows[2:], schemas.PRODUCT_EVENTS, landing, "b")
    event_stream.start_event_stream(spark, landing, sink, cp, RUN_TS).awaitTermination()
    everything = spark.createDataFrame(rows, schemas.PRODUCT_EVENTS)
    got = event_stream.read_event_output(spark, sink, "validation")
    assert sorted(map(str, got.collect())) == sorted(
        map(str, event_ops.validate_events(everything).collect()))
    enriched = event_stream.read_event_output(spark, sink, "enriched")
    assert enriched.count() == 4
    assert [r.event for r in event_stream.read_event_output(spark, sink, "quarantine")
            .collect()] == ["page_view"]
