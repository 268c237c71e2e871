-- uses: utilization_window, inpatient_readmissions
SELECT u.patient_id, total_encounters_12mo, ed_visits_12mo, ip_admissions_12mo, ambulatory_visits_12mo,
       telehealth_visits_12mo, preventable_ed_visits_12mo, after_hours_visits_12mo, weekend_visits_12mo,
       avg_ip_los_hours, max_ip_los_hours,
       coalesce(r.ip_30d_readmissions, 0) AS ip_30d_readmissions,
       last_ed_date, last_ip_date, last_encounter_date_12mo
FROM (
    SELECT patient_id,
           count(DISTINCT encounter_id) AS total_encounters_12mo,
           count(DISTINCT CASE WHEN class_code = 'EMER' THEN encounter_id END) AS ed_visits_12mo,
           count(DISTINCT CASE WHEN class_code = 'IMP' THEN encounter_id END) AS ip_admissions_12mo,
           count(DISTINCT CASE WHEN class_code = 'AMB' THEN encounter_id END) AS ambulatory_visits_12mo,
           count(DISTINCT CASE WHEN class_code = 'VR' THEN encounter_id END) AS telehealth_visits_12mo,
           count(DISTINCT CASE WHEN is_potentially_preventable_ed THEN encounter_id END) AS preventable_ed_visits_12mo,
           count(DISTINCT CASE WHEN class_code = 'AMB' AND is_after_hours THEN encounter_id END) AS after_hours_visits_12mo,
           count(DISTINCT CASE WHEN class_code = 'AMB' AND is_weekend_encounter THEN encounter_id END) AS weekend_visits_12mo,
           avg(CASE WHEN class_code = 'IMP' THEN encounter_length_hours END) AS avg_ip_los_hours,
           max(CASE WHEN class_code = 'IMP' THEN encounter_length_hours END) AS max_ip_los_hours,
           max(CASE WHEN class_code = 'EMER' THEN encounter_date END) AS last_ed_date,
           max(CASE WHEN class_code = 'IMP' THEN encounter_date END) AS last_ip_date,
           max(encounter_date) AS last_encounter_date_12mo
    FROM utilization_window
    GROUP BY patient_id
) u
LEFT JOIN inpatient_readmissions r USING (patient_id)
