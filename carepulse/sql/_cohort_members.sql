-- uses: patient_spine, care_gaps, utilization
SELECT s.patient_id, g.condition_type, s.state, s.urban_rural_classification, s.age_years, s.gender,
       s.n_chronic_conditions, s.n_active_medications, g.gap_flag, g.days_since_gap_obs, g.risk_tier,
       u.ed_visits_12mo, u.ip_admissions_12mo, u.preventable_ed_visits_12mo, u.is_ed_high_utilizer
FROM patient_spine s
JOIN care_gaps g USING (patient_id)
LEFT JOIN utilization u USING (patient_id)
