-- uses: patient_spine, observation_recency
SELECT md5(s.patient_id || '-' || m.condition_type) AS care_gap_id,
       s.patient_id, m.condition_type, m.gap_description, m.gap_loinc_code,
       coalesce(r.days_since_gap_obs, 9999) >= 365 AS gap_flag,
       s.age_years, s.gender, s.state, s.urban_rural_classification, s.n_chronic_conditions,
       s.n_ed_visits_12mo, s.n_ip_visits_12mo, s.n_active_medications, s.days_since_last_encounter,
       r.last_relevant_obs_date,
       coalesce(r.days_since_gap_obs, 9999) AS days_since_gap_obs,
       CASE WHEN coalesce(r.days_since_gap_obs, 9999) >= 730 THEN 'critical'
            WHEN coalesce(r.days_since_gap_obs, 9999) >= 365 THEN 'high'
            WHEN coalesce(r.days_since_gap_obs, 9999) >= 180 THEN 'medium'
            ELSE 'low' END AS risk_tier,
       TIMESTAMP '{run_ts}' AS _updated_at
FROM patient_spine s
JOIN (VALUES ('diabetes', 'HbA1c not measured in past 12 months', '4548-4'),
             ('hypertension', 'Blood pressure not recorded in past 12 months', '55284-4'),
             ('depression_screening', 'PHQ-9 depression screening not completed in 12 months', '44249-1'))
     AS m(condition_type, gap_description, gap_loinc_code)
  ON (m.condition_type = 'diabetes' AND (s.has_diabetes_t2 OR s.has_diabetes_t1))
  OR (m.condition_type = 'hypertension' AND s.has_hypertension)
  OR (m.condition_type = 'depression_screening' AND s.has_mental_health_dx)
LEFT JOIN observation_recency r ON r.patient_id = s.patient_id AND r.condition_type = m.condition_type
