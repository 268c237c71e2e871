"""Builders of small raw tables for tests. All values are made up for the tests."""

from __future__ import annotations

import json

from carepulse import schemas

INGESTED = "2026-01-10T08:00:00.000000"


def _fill(schema, rows):
    names = schema.fieldNames()
    out = []
    for r in rows:
        row = {n: None for n in names}
        row.update(r)
        if row.get("_ingested_at") is None and "_ingested_at" in names:
            row["_ingested_at"] = INGESTED
        if row.get("_raw") is None and "_raw" in names:
            row["_raw"] = json.dumps({k: v for k, v in r.items() if not k.startswith("_")},
                                     sort_keys=True)
        out.append(tuple(row[n] for n in names))
    return out


def raw(spark, table, rows):
    schema = schemas.RAW[table]
    return spark.createDataFrame(_fill(schema, rows), schema)


def table(spark, name, rows):
    schema = schemas.TABLES[name]
    return spark.createDataFrame(_fill(schema, rows), schema)


def chronic_codes(spark):
    codes = ["E10", "E11", "E13", "I10", "I11", "I12", "I25", "I50", "J44", "J45", "N18", "F32",
             "F33", "F41", "F31", "E78", "E66", "M05", "M06", "G43", "G40", "K50", "K51"]
    return spark.createDataFrame([(c, f"condition {c}", "chronic") for c in codes],
                                 schemas.CHRONIC_CODES)
