-- uses: stage_patients, stage_conditions, stage_observations
SELECT p.patient_id, h.last_hba1c_at,
       coalesce(CAST(date_diff('day', CAST(h.last_hba1c_at AS DATE), DATE '{as_of}') AS BIGINT), 9999) AS days_since_gap_obs,
       coalesce(CAST(date_diff('day', CAST(h.last_hba1c_at AS DATE), DATE '{as_of}') AS BIGINT), 9999) >= 365 AS gap_flag,
       CASE WHEN coalesce(date_diff('day', CAST(h.last_hba1c_at AS DATE), DATE '{as_of}'), 9999) >= 730 THEN 'critical'
            WHEN coalesce(date_diff('day', CAST(h.last_hba1c_at AS DATE), DATE '{as_of}'), 9999) >= 365 THEN 'high'
            WHEN coalesce(date_diff('day', CAST(h.last_hba1c_at AS DATE), DATE '{as_of}'), 9999) >= 180 THEN 'medium'
            ELSE 'low' END AS risk_tier
FROM stage_patients p
LEFT JOIN (SELECT patient_id, max(effective_datetime) AS last_hba1c_at
           FROM stage_observations
           WHERE status = 'final' AND loinc_code IN ('4548-4', '17856-6')
           GROUP BY patient_id) h USING (patient_id)
WHERE p.patient_id IN (SELECT patient_id FROM stage_conditions
                       WHERE condition_category IN ('diabetes_t2', 'diabetes_t1'))
