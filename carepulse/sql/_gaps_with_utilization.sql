-- uses: care_gaps, utilization
SELECT g.patient_id, g.condition_type, g.gap_flag, g.days_since_gap_obs, g.risk_tier, g.age_years,
       g.gender, g.urban_rural_classification, g.n_chronic_conditions, u.ed_visits_12mo,
       u.preventable_ed_visits_12mo, u.utilization_tier, u.is_ed_high_utilizer
FROM care_gaps g
LEFT JOIN utilization u USING (patient_id)
