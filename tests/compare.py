"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("patients", "conditions", "observations", "encounters", "medication_requests",
          "fhir_bundles", "requested_patients", "chronic_codes", "product_events", "gap_labels",
          "gap_scores", "score_batches", "gap_status_log", "care_team")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 9)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


_TYPES = {"string": "VARCHAR", "bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE",
          "boolean": "BOOLEAN", "date": "DATE", "timestamp_ntz": "TIMESTAMP",
          "array<string>": "VARCHAR[]", "array<double>": "DOUBLE[]"}


def duckdb_types(folder: str, sql: str) -> list[str]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [r[1] for r in con.execute(f"DESCRIBE {sql}").fetchall()]


def compare(spark_df, folder: str, sql: str) -> list[str]:
    """Differences between the Spark rows and the SQL rows, as readable lines (empty if equal)."""
    cols, expected = duckdb_rows(folder, sql)
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: spark {spark_df.columns} sql {cols}")
    spark_types = [_TYPES.get(f.dataType.simpleString(), f.dataType.simpleString())
                   for f in spark_df.schema.fields]
    sql_types = duckdb_types(folder, sql)
    if spark_types != sql_types:
        problems.append(f"types differ: spark {spark_types} sql {sql_types}")
    got = normalise([tuple(r) for r in spark_df.collect()])
    want = normalise(expected)
    if got != want:
        extra, missing = got - want, want - got
        problems.append(f"rows differ: {sum(got.values())} vs {sum(want.values())}; "
                        f"only spark {list(extra.items())[:3]}; only sql {list(missing.items())[:3]}")
    return problems
