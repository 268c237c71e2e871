-- uses: check_not_null, check_unique, check_accepted_values, check_relationships, check_ranges, check_encounter_dates
SELECT check_id, n_failures, n_failures = 0 AS passed,
       bool_and(n_failures = 0) OVER () AS all_passed
FROM (
    SELECT ids.check_id, CAST(coalesce(f.n, 0) AS BIGINT) AS n_failures
    FROM (VALUES ('not_null:stage_patients.patient_id'), ('not_null:stage_patients.birth_date'),
                 ('not_null:stage_conditions.condition_id'), ('not_null:stage_conditions.patient_id'),
                 ('not_null:stage_conditions.clinical_status'), ('not_null:stage_observations.observation_id'),
                 ('not_null:stage_observations.patient_id'), ('not_null:care_gaps.care_gap_id'),
                 ('not_null:care_gaps.patient_id'), ('not_null:care_gaps.condition_type'),
                 ('not_null:care_gaps.gap_flag'), ('not_null:care_gaps.days_since_gap_obs'),
                 ('not_null:utilization.patient_id'), ('not_null:population_health.cohort_id'),
                 ('not_null:population_health.patient_count'),
                 ('unique:stage_patients.patient_id'), ('unique:care_gaps.care_gap_id'),
                 ('unique:utilization.patient_id'), ('unique:population_health.cohort_id'),
                 ('accepted_values:stage_patients.gender'),
                 ('accepted_values:stage_patients.urban_rural_classification'),
                 ('accepted_values:stage_conditions.clinical_status'),
                 ('accepted_values:stage_conditions.condition_category'),
                 ('accepted_values:stage_observations.status'),
                 ('accepted_values:care_gaps.condition_type'), ('accepted_values:care_gaps.risk_tier'),
                 ('accepted_values:utilization.utilization_tier'),
                 ('relationships:stage_conditions.patient_id'), ('relationships:care_gaps.patient_id'),
                 ('between:care_gaps.days_since_gap_obs'), ('between:population_health.gap_rate'),
                 ('between:population_health.patient_count'),
                 ('encounter_dates:encounters.period_start')) AS ids(check_id)
    LEFT JOIN (
        SELECT check_id, sum(n_rows) AS n FROM (
            SELECT * FROM check_not_null UNION ALL SELECT * FROM check_unique
            UNION ALL SELECT * FROM check_accepted_values UNION ALL SELECT * FROM check_relationships
            UNION ALL SELECT * FROM check_ranges
            UNION ALL SELECT 'encounter_dates:encounters.period_start', NULL, count(*) FROM check_encounter_dates
        ) GROUP BY check_id
    ) f USING (check_id)
)
