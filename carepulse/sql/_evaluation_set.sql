-- uses: latest_labels
SELECT b.*, l.label
FROM (SELECT DISTINCT patient_id, condition_type, gap_risk_score, high_risk_flag
      FROM score_batches WHERE run_date = (SELECT max(run_date) FROM score_batches)) b
JOIN latest_labels l USING (patient_id, condition_type)
