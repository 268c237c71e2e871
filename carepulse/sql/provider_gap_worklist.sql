-- uses: care_gaps
WITH current_team AS (
  SELECT DISTINCT patient_id, provider_id FROM care_team
  WHERE assigned_on <= DATE '{as_of}' AND (ended_on IS NULL OR ended_on > DATE '{as_of}')
)
SELECT t.provider_id,
       CAST(row_number() OVER (PARTITION BY t.provider_id
            ORDER BY s.gap_risk_score DESC NULLS LAST, g.days_since_gap_obs DESC, g.patient_id,
                     g.condition_type) AS INTEGER) AS rank,
       g.patient_id, g.condition_type, g.days_since_gap_obs, g.risk_tier, s.gap_risk_score
FROM care_gaps g
LEFT JOIN current_team t ON t.patient_id = g.patient_id
LEFT JOIN gap_scores s ON s.patient_id = g.patient_id AND s.condition_type = g.condition_type
WHERE g.gap_flag
