"""The model build: staging views, the spine, deduplicated conditions and the marts.

``ClinicalModels`` composes the operators over one set of raw tables. Each
model is built once per object and reused by everything downstream, so a
job's whole plan shares one scan per raw table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from carepulse.config import DEFAULT, Params
from carepulse.operators import (
    cohorts, conditions, gaps, reports, spine, staging, summaries, utilization as util,
)
from carepulse.sources.tables import TableStore, load_code_set, read_table

STAGING_MODELS = ("stage_patients", "stage_conditions", "stage_observations",
                  "stage_encounters", "stage_medications")
TABLE_MODELS = ("patient_spine", "deduped_conditions", "care_gaps", "utilization",
                "population_health")


class ClinicalModels:
    """Every model of the build over the raw tables at ``location``.

    With a ``store``, the spine is written once and read back by all marts,
    which cuts the lineage at the table every mart shares.
    """

    def __init__(self, spark: SparkSession, location: str, params: Params = DEFAULT,
                 store: TableStore | None = None, raw: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.location = location
        self.params = params
        self.store = store
        self._raw = dict(raw or {})

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            if name == "chronic_codes" and self.params.code_set:
                self._raw[name] = load_code_set(self.spark, self.params.code_set)
            else:
                self._raw[name] = read_table(self.spark, self.location, name)
        return self._raw[name]

    # Staging -----------------------------------------------------------------------------
    @cached_property
    def stage_patients(self) -> DataFrame:
        return staging.stage_patients(self.raw("patients"), self.params.as_of)

    @cached_property
    def stage_conditions(self) -> DataFrame:
        return staging.stage_conditions(self.raw("conditions"), self.raw("chronic_codes"))

    @cached_property
    def stage_observations(self) -> DataFrame:
        return staging.stage_observations(self.raw("observations"))

    @cached_property
    def stage_encounters(self) -> DataFrame:
        return staging.stage_encounters(self.raw("encounters"), self.params.as_of,
                                        self.params.lookback_months)

    @cached_property
    def stage_medications(self) -> DataFrame:
        return staging.stage_medications(self.raw("medication_requests"), self.params.as_of,
                                         self.params.lookback_months)

    # Intermediate ------------------------------------------------------------------------
    @cached_property
    def condition_summary(self) -> DataFrame:
        return summaries.condition_summary(self.stage_conditions)

    @cached_property
    def encounter_summary(self) -> DataFrame:
        return summaries.encounter_summary(self.stage_encounters, self.params.as_of,
                                           self.params.lookback_months)

    @cached_property
    def medication_summary(self) -> DataFrame:
        return summaries.medication_summary(self.stage_medications)

    @cached_property
    def patient_spine_plan(self) -> DataFrame:
        return spine.patient_spine(self.stage_patients, self.condition_summary,
                                   self.encounter_summary, self.medication_summary)

    @cached_property
    def patient_spine_path(self) -> str:
        """The version of the spine that this build has written."""
        return self.store.write("patient_spine", self.patient_spine_plan)

    @cached_property
    def patient_spine(self) -> DataFrame:
        if self.store is None:
            return self.patient_spine_plan
        return self.spark.read.parquet(self.patient_spine_path)

    @cached_property
    def deduped_conditions(self) -> DataFrame:
        return conditions.dedupe_conditions(self.stage_conditions)

    @cached_property
    def patient_spine_deduped(self) -> DataFrame:
        summary = summaries.condition_summary(self.deduped_conditions)
        return spine.patient_spine(self.stage_patients, summary, self.encounter_summary,
                                   self.medication_summary)

    # Marts -------------------------------------------------------------------------------
    @cached_property
    def observation_recency(self) -> DataFrame:
        return gaps.observation_recency(self.stage_observations, self.params.as_of)

    @cached_property
    def care_gaps(self) -> DataFrame:
        return gaps.care_gaps(self.patient_spine, self.observation_recency, self.params.run_ts,
                              self.params.gap_days,
                              measure_gap_days=self.params.measure_gap_days)

    @cached_property
    def utilization_counts(self) -> DataFrame:
        counts = util.utilization_counts(self.stage_encounters, self.params.readmission_days)
        # Read by the statistics and by the mart: keep it rather than rebuild it.
        return counts.persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def population_stats(self) -> DataFrame:
        return util.population_stats(self.utilization_counts)

    @cached_property
    def utilization(self) -> DataFrame:
        return util.utilization(self.patient_spine, self.utilization_counts,
                                self.population_stats, self.params.run_ts)

    @cached_property
    def cohort_members(self) -> DataFrame:
        return cohorts.cohort_members(self.patient_spine, self.care_gaps, self.utilization)

    @cached_property
    def population_health(self) -> DataFrame:
        return cohorts.population_health(self.cohort_members, self.params.run_ts)

    # Reports -----------------------------------------------------------------------------
    @cached_property
    def gaps_with_utilization(self) -> DataFrame:
        return reports.gaps_with_utilization(self.care_gaps, self.utilization)

    @cached_property
    def gaps_by_cohort(self) -> DataFrame:
        return reports.gaps_by_cohort(self.gaps_with_utilization)

    @cached_property
    def gaps_by_utilization_tier(self) -> DataFrame:
        return reports.gaps_by_utilization_tier(self.gaps_with_utilization)

    @cached_property
    def gaps_by_age_band(self) -> DataFrame:
        return reports.gaps_by_age_band(self.gaps_with_utilization)

    @cached_property
    def care_gap_report(self) -> DataFrame:
        return reports.care_gap_report(self.gaps_by_cohort, self.gaps_by_utilization_tier)

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)
