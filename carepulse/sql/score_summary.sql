-- uses: latest_labels
SELECT run_date, count(*) AS n_scored, count(*) FILTER (WHERE high_risk_flag = 1) AS n_flagged,
       RRATIO(count(*) FILTER (WHERE high_risk_flag = 1), count(*), 4) AS flagged_share,
       count(l.label) AS n_labelled,
       RRATIO(sum(l.label), count(l.label), 4) AS prevalence
FROM (SELECT DISTINCT run_date, patient_id, condition_type, gap_risk_score, high_risk_flag FROM score_batches) b
LEFT JOIN latest_labels l USING (patient_id, condition_type)
GROUP BY run_date
ORDER BY run_date
