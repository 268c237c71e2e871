-- uses: stage_patients, stage_conditions, care_gaps
SELECT 'relationships:stage_conditions.patient_id' AS check_id, patient_id AS failing_value, count(*) AS n_rows
FROM stage_conditions
WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM stage_patients WHERE patient_id IS NOT NULL)
GROUP BY patient_id
UNION ALL
SELECT 'relationships:care_gaps.patient_id', patient_id, count(*)
FROM care_gaps
WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM stage_patients WHERE patient_id IS NOT NULL)
GROUP BY patient_id
