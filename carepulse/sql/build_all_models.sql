-- uses: stage_patients, stage_conditions, stage_observations, stage_encounters, stage_medications, patient_spine, deduped_conditions, care_gaps, utilization, population_health
SELECT 'stage_patients' AS model_name, 'view' AS kind, count(*) AS row_count FROM stage_patients
UNION ALL SELECT 'stage_conditions', 'view', count(*) FROM stage_conditions
UNION ALL SELECT 'stage_observations', 'view', count(*) FROM stage_observations
UNION ALL SELECT 'stage_encounters', 'view', count(*) FROM stage_encounters
UNION ALL SELECT 'stage_medications', 'view', count(*) FROM stage_medications
UNION ALL SELECT 'patient_spine', 'table', count(*) FROM patient_spine
UNION ALL SELECT 'deduped_conditions', 'table', count(*) FROM deduped_conditions
UNION ALL SELECT 'care_gaps', 'table', count(*) FROM care_gaps
UNION ALL SELECT 'utilization', 'table', count(*) FROM utilization
UNION ALL SELECT 'population_health', 'table', count(*) FROM population_health
