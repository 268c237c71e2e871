-- uses: care_gaps, population_health
SELECT 'between:care_gaps.days_since_gap_obs' AS check_id, CAST(days_since_gap_obs AS VARCHAR) AS failing_value, count(*) AS n_rows
FROM care_gaps WHERE days_since_gap_obs IS NOT NULL AND days_since_gap_obs NOT BETWEEN 0 AND 10000
GROUP BY days_since_gap_obs
UNION ALL
SELECT 'between:population_health.gap_rate', CAST(gap_rate AS VARCHAR), count(*)
FROM population_health WHERE gap_rate IS NOT NULL AND gap_rate NOT BETWEEN 0 AND 1 GROUP BY gap_rate
UNION ALL
SELECT 'between:population_health.patient_count', CAST(patient_count AS VARCHAR), count(*)
FROM population_health WHERE patient_count IS NOT NULL AND patient_count NOT BETWEEN 0 AND 100000000
GROUP BY patient_count
