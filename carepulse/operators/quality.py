"""Data-quality checks over staged and mart tables.

Every check returns its failing values as rows of (check_id, failing_value,
n_rows); no rows means a pass. Each check is one aggregate over the checked
table, so it scales with the table and never brings rows to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse import rules
from carepulse.functions import parse_timestamp

CHECK_COLUMNS = ("check_id", "failing_value", "n_rows")

# Declared checks, as (model, column) and their arguments.
NOT_NULL = (
    ("stage_patients", "patient_id"), ("stage_patients", "birth_date"),
    ("stage_conditions", "condition_id"), ("stage_conditions", "patient_id"),
    ("stage_conditions", "clinical_status"),
    ("stage_observations", "observation_id"), ("stage_observations", "patient_id"),
    ("care_gaps", "care_gap_id"), ("care_gaps", "patient_id"), ("care_gaps", "condition_type"),
    ("care_gaps", "gap_flag"), ("care_gaps", "days_since_gap_obs"),
    ("utilization", "patient_id"),
    ("population_health", "cohort_id"), ("population_health", "patient_count"),
)
UNIQUE = (
    ("stage_patients", "patient_id"), ("care_gaps", "care_gap_id"),
    ("utilization", "patient_id"), ("population_health", "cohort_id"),
)
ACCEPTED_VALUES = (
    ("stage_patients", "gender", rules.GENDERS),
    ("stage_patients", "urban_rural_classification", ("urban", "suburban", "rural")),
    ("stage_conditions", "clinical_status", rules.KEPT_CLINICAL_STATUSES),
    ("stage_conditions", "condition_category",
     tuple(c for _, c in rules.CONDITION_CATEGORIES) + (rules.CONDITION_CATEGORY_DEFAULT,)),
    ("stage_observations", "status",
     ("registered", "preliminary", "final", "amended", "corrected", "cancelled",
      "entered-in-error", "unknown")),
    ("care_gaps", "condition_type", rules.CONDITION_TYPES),
    ("care_gaps", "risk_tier", ("critical", "high", "medium", "low")),
    ("utilization", "utilization_tier", rules.UTILIZATION_TIERS),
)
RELATIONSHIPS = (
    ("stage_conditions", "patient_id", "stage_patients", "patient_id"),
    ("care_gaps", "patient_id", "stage_patients", "patient_id"),
)
RANGES = (
    ("care_gaps", "days_since_gap_obs", 0, 10000),
    ("population_health", "gap_rate", 0, 1),
    ("population_health", "patient_count", 0, 100_000_000),
)
ENCOUNTER_DATES_CHECK = "encounter_dates:encounters.period_start"


def _rows(df: DataFrame, check_id: str, value: Column, where: Column) -> DataFrame:
    return (df.where(where).groupBy(value.cast("string").alias("failing_value"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(check_id).alias("check_id"), "failing_value", "n_rows"))


def check_not_null(df: DataFrame, model: str, column: str) -> DataFrame:
    """One row with the number of NULLs, when there is any."""
    n = df.agg(F.count_if(F.col(column).isNull()).alias("n_rows"))
    return n.where(F.col("n_rows") > 0).select(
        F.lit(f"not_null:{model}.{column}").alias("check_id"),
        F.lit(None).cast("string").alias("failing_value"), "n_rows")


def check_unique(df: DataFrame, model: str, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their number of occurrences."""
    counts = (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("v"))
              .agg(F.count(F.lit(1)).alias("n_rows")))
    return counts.where(F.col("n_rows") > 1).select(
        F.lit(f"unique:{model}.{column}").alias("check_id"),
        F.col("v").cast("string").alias("failing_value"), "n_rows")


def check_accepted_values(df: DataFrame, model: str, column: str, values: Iterable[str]
                          ) -> DataFrame:
    """Distinct non-NULL values outside the list (exact, case-sensitive)."""
    c = F.col(column)
    return _rows(df, f"accepted_values:{model}.{column}", c,
                 c.isNotNull() & ~c.isin(*list(values)))


def check_relationship(child: DataFrame, model: str, column: str, parent: DataFrame,
                       key: str) -> DataFrame:
    """Distinct non-NULL child values without an equal parent value."""
    values = (child.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n_rows")))
    keys = parent.select(F.col(key).alias("v")).where(F.col("v").isNotNull()).distinct()
    return values.join(keys, "v", "left_anti").select(
        F.lit(f"relationships:{model}.{column}").alias("check_id"),
        F.col("v").cast("string").alias("failing_value"), "n_rows")


def check_between(df: DataFrame, model: str, column: str, low, high) -> DataFrame:
    """Distinct non-NULL values outside the inclusive range."""
    c = F.col(column)
    return _rows(df, f"between:{model}.{column}", c, c.isNotNull() & ~c.between(low, high))


def check_encounter_dates(raw_encounters: DataFrame) -> DataFrame:
    """Finished raw encounters whose start does not parse; staging would drop them."""
    return raw_encounters.where(
        (F.lower(F.col("status")) == "finished")
        & parse_timestamp(F.col("period_start")).isNull()
    ).select("encounter_id", "patient_id", "period_start", "_ingested_at")


def all_check_ids() -> list[str]:
    ids = [f"not_null:{m}.{c}" for m, c in NOT_NULL]
    ids += [f"unique:{m}.{c}" for m, c in UNIQUE]
    ids += [f"accepted_values:{m}.{c}" for m, c, _ in ACCEPTED_VALUES]
    ids += [f"relationships:{m}.{c}" for m, c, _, _ in RELATIONSHIPS]
    ids += [f"between:{m}.{c}" for m, c, _, _ in RANGES]
    ids.append(ENCOUNTER_DATES_CHECK)
    return ids


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _by_model(checks):
    grouped: dict[str, list] = {}
    for check in checks:
        grouped.setdefault(check[0], []).append(check)
    return grouped


def not_null_failures(models: Mapping[str, DataFrame], required=NOT_NULL) -> DataFrame:
    """The not-NULL checks: one aggregate per checked table counts the NULLs of all its columns."""
    parts = []
    for model, checks in _by_model(required).items():
        counts = models[model].agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}")
                                     for i, (_, c) in enumerate(checks)])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(f"not_null:{model}.{c}").alias("check_id"),
                     F.col(f"_n{i}").alias("n_rows")) for i, (_, c) in enumerate(checks)]))
        parts.append(counts.select(stacked.alias("r")).where(F.col("r.n_rows") > 0).select(
            "r.check_id", F.lit(None).cast("string").alias("failing_value"), "r.n_rows"))
    return _union(parts)


def unique_failures(models: Mapping[str, DataFrame]) -> DataFrame:
    return _union([check_unique(models[m], m, c) for m, c in UNIQUE])


def _value_checks(accepted=True, ranges=True) -> list[tuple[str, str, Column, Column]]:
    checks = []
    if accepted:
        checks += [(m, f"accepted_values:{m}.{c}", F.col(c),
                    F.col(c).isNotNull() & ~F.col(c).isin(*list(v)))
                   for m, c, v in ACCEPTED_VALUES]
    if ranges:
        checks += [(m, f"between:{m}.{c}", F.col(c),
                    F.col(c).isNotNull() & ~F.col(c).between(lo, hi))
                   for m, c, lo, hi in RANGES]
    return checks


def _value_failures(models: Mapping[str, DataFrame], checks) -> DataFrame:
    """Failing values of row-wise checks, in one pass and one aggregate per checked table.

    Each row yields a (check_id, value) pair for every check it fails; the
    pairs are counted with a combinable aggregate, so only one row per
    distinct failing value and task is shuffled.
    """
    parts = []
    for model, group in _by_model(checks).items():
        pairs = F.filter(F.array(*[
            F.when(fails, F.struct(F.lit(cid).alias("check_id"),
                                   value.cast("string").alias("failing_value")))
            for _, cid, value, fails in group]), lambda x: x.isNotNull())
        parts.append(models[model].select(F.explode(pairs).alias("f"))
                     .groupBy("f.check_id", "f.failing_value")
                     .agg(F.count(F.lit(1)).alias("n_rows")))
    return _union(parts)


def accepted_value_failures(models: Mapping[str, DataFrame]) -> DataFrame:
    return _value_failures(models, _value_checks(ranges=False))


def relationship_failures(models: Mapping[str, DataFrame]) -> DataFrame:
    return _union([check_relationship(models[m], m, c, models[p], k)
                   for m, c, p, k in RELATIONSHIPS])


def range_failures(models: Mapping[str, DataFrame]) -> DataFrame:
    return _value_failures(models, _value_checks(accepted=False))


def single_checks(models: Mapping[str, DataFrame], raw_encounters: Callable[[], DataFrame]
                  ) -> list[Callable[[], DataFrame]]:
    """One function per declared check, in the order of ``all_check_ids``."""
    checks = [partial(not_null_failures, models, [c]) for c in NOT_NULL]
    checks += [lambda m=m, c=c: check_unique(models[m], m, c) for m, c in UNIQUE]
    accepted, ranges = _value_checks(ranges=False), _value_checks(accepted=False)
    checks += [partial(_value_failures, models, [c]) for c in accepted]
    checks += [lambda m=m, c=c, p=p, k=k: check_relationship(models[m], m, c, models[p], k)
               for m, c, p, k in RELATIONSHIPS]
    checks += [partial(_value_failures, models, [c]) for c in ranges]
    return [*checks, lambda: _date_failures(raw_encounters())]


def _date_failures(raw_encounters: DataFrame) -> DataFrame:
    return _rows(check_encounter_dates(raw_encounters), ENCOUNTER_DATES_CHECK,
                 F.col("period_start"), F.lit(True))


def failing_rows(models: Mapping[str, DataFrame], raw_encounters: DataFrame) -> DataFrame:
    """Every failing value of all 33 checks, with the encounter-date rows counted per value."""
    return _union([not_null_failures(models), unique_failures(models),
                   _value_failures(models, _value_checks()), relationship_failures(models),
                   _date_failures(raw_encounters)])


def summarize_checks(failures: DataFrame) -> DataFrame:
    """One row per declared check: failing rows, pass flag and whether all passed."""
    spark = failures.sparkSession
    ids = spark.createDataFrame([(i,) for i in all_check_ids()], "check_id string")
    totals = failures.groupBy("check_id").agg(F.sum("n_rows").alias("n_failures"))
    rows = ids.join(F.broadcast(totals), "check_id", "left").select(
        "check_id", F.coalesce("n_failures", F.lit(0)).cast("bigint").alias("n_failures"))
    from pyspark.sql import Window
    everything = Window.partitionBy()
    # 33 rows: a window over the whole (tiny) table is the simplest total.
    return rows.select("check_id", "n_failures", (F.col("n_failures") == 0).alias("passed"),
                       F.bool_and(F.col("n_failures") == 0).over(everything).alias(
                           "all_passed"))


class ChecksFailed(RuntimeError):
    """Raised to block scoring and publishing when a data check failed."""


def assert_passed(summary: DataFrame) -> None:
    failed = [r["check_id"] for r in summary.where(~F.col("passed")).select("check_id").collect()]
    if failed:
        raise ChecksFailed("data checks failed: " + ", ".join(sorted(failed)))
