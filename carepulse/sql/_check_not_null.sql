-- uses: stage_patients, stage_conditions, stage_observations, care_gaps, utilization, population_health
SELECT check_id, CAST(NULL AS VARCHAR) AS failing_value, n_rows FROM (
    SELECT 'not_null:stage_patients.patient_id' AS check_id, count(*) FILTER (WHERE patient_id IS NULL) AS n_rows FROM stage_patients
    UNION ALL SELECT 'not_null:stage_patients.birth_date', count(*) FILTER (WHERE birth_date IS NULL) FROM stage_patients
    UNION ALL SELECT 'not_null:stage_conditions.condition_id', count(*) FILTER (WHERE condition_id IS NULL) FROM stage_conditions
    UNION ALL SELECT 'not_null:stage_conditions.patient_id', count(*) FILTER (WHERE patient_id IS NULL) FROM stage_conditions
    UNION ALL SELECT 'not_null:stage_conditions.clinical_status', count(*) FILTER (WHERE clinical_status IS NULL) FROM stage_conditions
    UNION ALL SELECT 'not_null:stage_observations.observation_id', count(*) FILTER (WHERE observation_id IS NULL) FROM stage_observations
    UNION ALL SELECT 'not_null:stage_observations.patient_id', count(*) FILTER (WHERE patient_id IS NULL) FROM stage_observations
    UNION ALL SELECT 'not_null:care_gaps.care_gap_id', count(*) FILTER (WHERE care_gap_id IS NULL) FROM care_gaps
    UNION ALL SELECT 'not_null:care_gaps.patient_id', count(*) FILTER (WHERE patient_id IS NULL) FROM care_gaps
    UNION ALL SELECT 'not_null:care_gaps.condition_type', count(*) FILTER (WHERE condition_type IS NULL) FROM care_gaps
    UNION ALL SELECT 'not_null:care_gaps.gap_flag', count(*) FILTER (WHERE gap_flag IS NULL) FROM care_gaps
    UNION ALL SELECT 'not_null:care_gaps.days_since_gap_obs', count(*) FILTER (WHERE days_since_gap_obs IS NULL) FROM care_gaps
    UNION ALL SELECT 'not_null:utilization.patient_id', count(*) FILTER (WHERE patient_id IS NULL) FROM utilization
    UNION ALL SELECT 'not_null:population_health.cohort_id', count(*) FILTER (WHERE cohort_id IS NULL) FROM population_health
    UNION ALL SELECT 'not_null:population_health.patient_count', count(*) FILTER (WHERE patient_count IS NULL) FROM population_health
)
WHERE n_rows > 0
