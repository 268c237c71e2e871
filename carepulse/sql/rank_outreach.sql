SELECT condition_type, rank, patient_id, gap_risk_score, high_risk_flag
FROM (SELECT condition_type,
             CAST(row_number() OVER (PARTITION BY condition_type ORDER BY gap_risk_score DESC, patient_id ASC) AS INTEGER) AS rank,
             patient_id, gap_risk_score, high_risk_flag
      FROM gap_scores)
WHERE rank <= 100
