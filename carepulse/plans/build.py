"""The nightly model build.

Staging models are published as temporary views. The five tables are
written in dependency order, each as a new version under the table store:
the previous version stays readable until the new one has committed, and a
rebuild never appends to an earlier build. The spine is written first and
read back by every mart; statistics are collected on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepulse.config import DEFAULT, Params
from carepulse.plans.models import STAGING_MODELS, TABLE_MODELS, ClinicalModels
from carepulse.sources.tables import TableStore


def analyze(spark: SparkSession, path: str, name: str) -> None:
    """Register a written table in the session catalog and collect its statistics."""
    table = f"carepulse_{name}"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=path, source="parquet")
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR ALL COLUMNS")


def build_all_models(spark: SparkSession, location: str, store: TableStore,
                     params: Params = DEFAULT, raw: dict[str, DataFrame] | None = None
                     ) -> tuple[DataFrame, ClinicalModels]:
    """Stage the raw tables and rebuild every table; one row per model with its row count.

    ``raw`` replaces some of the raw tables at ``location``, for example
    with rows a load has just appended.
    """
    models = ClinicalModels(spark, location, params, store=store, raw=raw)
    counts: list[tuple[str, str, int]] = []
    for name in STAGING_MODELS:
        df = models.model(name)
        df.createOrReplaceTempView(name)
        counts.append((name, "view", df.count()))
    # The spine first: every mart reads the written spine.
    spine = models.patient_spine
    analyze(spark, models.patient_spine_path, "patient_spine")
    published = {"patient_spine": spine}
    for name in TABLE_MODELS[1:]:
        published[name] = store.publish(name, models.model(name))
        # Later models read the written table, not a second evaluation of its plan.
        models.__dict__[name] = published[name]
    models.utilization_counts.unpersist()
    for name in TABLE_MODELS:
        counts.append((name, "table", published[name].count()))
    result = spark.createDataFrame(counts, "model_name string, kind string, row_count bigint")
    return result, models
