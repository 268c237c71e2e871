-- uses: stage_patients, stage_medications
SELECT p.patient_id, p.age_years,
       count(DISTINCT m.medication_request_id) AS n_beers_orders,
       max(m.authored_on) AS last_authored_on
FROM stage_patients p
JOIN stage_medications m ON m.patient_id = p.patient_id
WHERE p.age_years >= 65 AND m.status = 'active' AND m.is_beers_criteria_med
GROUP BY p.patient_id, p.age_years
