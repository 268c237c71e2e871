-- uses: stage_patients, condition_summary, encounter_summary, medication_summary
SELECT p.patient_id, p.last_name, p.first_name, p.birth_date, p.age_years, p.gender, p.postal_code,
       p.zip3, p.state, p.urban_rural_classification,
       coalesce(c.n_conditions_total, 0) AS n_conditions_total,
       coalesce(c.n_chronic_conditions, 0) AS n_chronic_conditions,
       coalesce(c.n_active_conditions, 0) AS n_active_conditions,
       coalesce(c.has_diabetes_t2, false) AS has_diabetes_t2,
       coalesce(c.has_diabetes_t1, false) AS has_diabetes_t1,
       coalesce(c.has_hypertension, false) AS has_hypertension,
       coalesce(c.has_mental_health_dx, false) AS has_mental_health_dx,
       coalesce(c.has_ckd, false) AS has_ckd,
       coalesce(e.n_encounters_total, 0) AS n_encounters_total,
       coalesce(e.n_encounters_12mo, 0) AS n_encounters_12mo,
       coalesce(e.n_ed_visits_12mo, 0) AS n_ed_visits_12mo,
       coalesce(e.n_ip_visits_12mo, 0) AS n_ip_visits_12mo,
       coalesce(e.n_ambulatory_visits_12mo, 0) AS n_ambulatory_visits_12mo,
       e.last_encounter_date,
       coalesce(e.days_since_last_encounter, 9999) AS days_since_last_encounter,
       coalesce(m.n_medications_total, 0) AS n_medications_total,
       coalesce(m.n_active_medications, 0) AS n_active_medications
FROM stage_patients p
LEFT JOIN condition_summary c USING (patient_id)
LEFT JOIN encounter_summary e USING (patient_id)
LEFT JOIN medication_summary m USING (patient_id)
