-- uses: stage_patients, care_gaps, utilization, population_health
SELECT 'unique:stage_patients.patient_id' AS check_id, CAST(patient_id AS VARCHAR) AS failing_value, count(*) AS n_rows
FROM stage_patients WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1
UNION ALL
SELECT 'unique:care_gaps.care_gap_id', care_gap_id, count(*) FROM care_gaps
WHERE care_gap_id IS NOT NULL GROUP BY care_gap_id HAVING count(*) > 1
UNION ALL
SELECT 'unique:utilization.patient_id', patient_id, count(*) FROM utilization
WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1
UNION ALL
SELECT 'unique:population_health.cohort_id', cohort_id, count(*) FROM population_health
WHERE cohort_id IS NOT NULL GROUP BY cohort_id HAVING count(*) > 1
