"""Latest version per key, as an aggregate rather than a window.

A window partitioned by the key sends every row of a key to one task, so a
key holding a large share of the rows becomes one huge task. Taking the
maximum of a struct whose leading fields are the ordering is an ordinary
aggregate: Spark combines it map-side before the shuffle, so each task ships
at most one candidate per key no matter how hot the key is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions import parse_timestamp


def ingest_order(ingested_at: Column) -> list[Column]:
    """Sort fields, for ``max``, that put the latest parsed time first and NULL last."""
    ts = parse_timestamp(ingested_at)
    return [ts.isNotNull(), ts]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   count_as: str | None = None, columns: Sequence[str] | None = None
                   ) -> DataFrame:
    """One row per key: the row that is greatest by ``order`` and then by all columns.

    The final tie-break on every column makes the choice deterministic; rows
    equal in every column are copies, so any of them is the same row.
    ``count_as`` adds the number of rows of the key, copies included.
    ``columns`` (default all) are the columns returned; a wide column that
    only orders the rows, such as a raw JSON copy, is then carried once, in
    the order, instead of twice.
    """
    data_cols = list(columns) if columns is not None else df.columns
    candidate = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        F.struct(*[F.col(c) for c in data_cols]).alias("_row"),
    )
    aggs = [F.max(candidate).alias("_best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(f"_best._row.{c}").alias(c) for c in data_cols]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def latest_resource_versions(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """The latest version of every resource of each raw table, with its version count.

    ``raw_tables`` maps a raw table name to its rows; the resource id is the
    table's first column. Ordering: latest parsed ``_ingested_at`` (NULL or
    unparseable last), then the greatest ``_raw``.
    """
    parts = []
    for name, df in raw_tables.items():
        id_col = df.columns[0]
        rows = df.select(F.lit(name).alias("table_name"), F.col(id_col).alias("resource_id"),
                         "_ingested_at", "_raw")
        parts.append(rows)
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    ts = parse_timestamp(F.col("_ingested_at"))
    best = F.max(F.struct(ts.isNotNull().alias("a"), ts.alias("b"), F.col("_raw").alias("c"),
                          F.col("_ingested_at").alias("d")))
    return (union.groupBy("table_name", "resource_id")
            .agg(best.alias("_best"), F.count(F.lit(1)).alias("n_versions"))
            .select("table_name", "resource_id", F.col("_best.d").alias("_ingested_at"),
                    F.col("_best.c").alias("_raw"), "n_versions"))
