-- uses: stage_medications
SELECT patient_id,
       count(DISTINCT CASE WHEN status = 'active' THEN medication_request_id END) AS n_active_orders,
       count(DISTINCT CASE WHEN status = 'active' AND medication_class = 'antidiabetic' THEN medication_request_id END) AS n_active_antidiabetic,
       count(DISTINCT CASE WHEN status = 'active' AND medication_class = 'antihypertensive' THEN medication_request_id END) AS n_active_antihypertensive,
       count(DISTINCT CASE WHEN status = 'active' AND medication_class = 'statin' THEN medication_request_id END) AS n_active_statin,
       count(DISTINCT CASE WHEN status = 'active' AND medication_class = 'antidepressant' THEN medication_request_id END) AS n_active_antidepressant,
       count(DISTINCT CASE WHEN status = 'active' AND medication_class = 'anticoagulant' THEN medication_request_id END) AS n_active_anticoagulant,
       count(DISTINCT CASE WHEN status = 'active' AND medication_class = 'opioid' THEN medication_request_id END) AS n_active_opioid,
       count(DISTINCT CASE WHEN status = 'active' AND medication_class = 'other' THEN medication_request_id END) AS n_active_other
FROM stage_medications
GROUP BY patient_id
