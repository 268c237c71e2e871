-- uses: stage_observations
SELECT o.patient_id, m.condition_type,
       max(o.effective_datetime) AS last_relevant_obs_date,
       CAST(date_diff('day', CAST(max(o.effective_datetime) AS DATE), DATE '{as_of}') AS BIGINT) AS days_since_gap_obs
FROM stage_observations o
JOIN (VALUES ('4548-4', 'diabetes'), ('17856-6', 'diabetes'),
             ('55284-4', 'hypertension'), ('8480-6', 'hypertension'), ('8462-4', 'hypertension'),
             ('44249-1', 'depression_screening'), ('89204-2', 'depression_screening'))
     AS m(loinc_code, condition_type) ON o.loinc_code = m.loinc_code
WHERE o.status = 'final'
GROUP BY o.patient_id, m.condition_type
