-- uses: stage_medications
SELECT patient_id,
       count(DISTINCT medication_request_id) AS n_medications_total,
       count(DISTINCT CASE WHEN status = 'active' THEN medication_request_id END) AS n_active_medications
FROM stage_medications
GROUP BY patient_id
