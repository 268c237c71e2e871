-- uses: care_gaps
SELECT 'care_gap_flagged' AS event, 'carepulse' AS distinct_id, sha256(s.patient_id) AS patient_hash,
       'carepulse' AS customer_id, s.condition_type, g.days_since_gap_obs AS days_since_obs,
       g.gap_loinc_code AS gap_type, g.risk_tier, s.gap_risk_score AS ml_risk_score
FROM gap_scores s
JOIN care_gaps g ON g.patient_id = s.patient_id AND g.condition_type = s.condition_type
WHERE s.high_risk_flag
