-- uses: care_gaps, encounter_summary, latest_labels
SELECT g.patient_id, g.condition_type, g.age_years AS age, g.n_chronic_conditions, g.n_ed_visits_12mo,
       g.n_ip_visits_12mo, g.days_since_last_encounter, g.days_since_gap_obs, g.n_active_medications,
       CAST(coalesce(l.n_unique_providers_12mo, e.n_unique_encounter_types, 0) AS BIGINT) AS n_unique_providers_12mo,
       g.gender, g.urban_rural_classification, l.label AS gap_closed_30d
FROM care_gaps g
JOIN latest_labels l USING (patient_id, condition_type)
LEFT JOIN encounter_summary e USING (patient_id)
WHERE g.days_since_gap_obs >= 30
