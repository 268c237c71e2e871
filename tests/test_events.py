import datetime as dt
import json

import pytest

from carepulse.operators import events
from rows import table

RUN_TS = dt.datetime(2026, 7, 1, 6, 0)
SENT = dt.datetime(2026, 6, 1)


def ev(spark, items):
    return table(spark, "product_events",
                 [{"event": e, "distinct_id": d, "properties": json.dumps(p), "sent_at": SENT}
                  for e, d, p in items])


def test_validation_null_is_present_and_absent_is_missing(spark):
    props = {"customer_id": None, "dashboard_type": "gaps", "patient_count": 3}
    df = ev(spark, [("dashboard_viewed", "u1", props),
                    ("dashboard_viewed", "u1", {**props, "filter_applied": None}),
                    ("Dashboard_Viewed", "u1", props)])
    got = [(r.status, r.missing) for r in events.validate_events(df).collect()]
    assert got == [("missing_properties", ["filter_applied"]), ("valid", []),
                   ("unknown_event", None)]
    with pytest.raises(Exception):
        events.validate_events(df, strict=True).collect()


def test_enrich_resolves_distinct_id_and_stamps(spark):
    df = ev(spark, [("dashboard_viewed", "", {"customer_id": "c9", "_tracked_at": "old"}),
                    ("dashboard_viewed", None, {"customer_id": None}),
                    ("dashboard_viewed", None, {"patient_count": 1.5}),
                    ("dashboard_viewed", "u7", {}),
                    ("page_view", "u1", {})])
    rows = events.enrich_events(df, RUN_TS).collect()
    assert [r.distinct_id for r in rows] == ["c9", None, "unknown", "u7"]
    first = json.loads(rows[0].properties)
    assert first == {"customer_id": "c9", "_schema_version": "1.0",
                     "_tracked_at": "2026-07-01T06:00:00.000000"}
    assert json.loads(rows[2].properties)["patient_count"] == 1.5


def test_consolidation_rate(spark):
    before = spark.createDataFrame([("p",)] * 247, "patient_id string")
    after = spark.createDataFrame([("p",)] * 209, "patient_id string")
    r = events.consolidation_events(before, after, "cust").first()
    assert (r.source_count, r.dedup_removed, r.final_count, r.dedup_rate) == (247, 38, 209, 0.154)
