WITH run_rows AS (
    SELECT DISTINCT run_date, patient_id, condition_type, gap_risk_score, high_risk_flag = 1 AS high_risk_flag, scored_at
    FROM score_batches
), applied AS (
    SELECT * FROM run_rows
    WHERE (run_date, patient_id, condition_type) IN (
        SELECT (run_date, patient_id, condition_type) FROM run_rows
        GROUP BY run_date, patient_id, condition_type HAVING count(*) = 1)
), latest AS (
    SELECT patient_id, condition_type, gap_risk_score, high_risk_flag, scored_at
    FROM (SELECT *, row_number() OVER (PARTITION BY patient_id, condition_type ORDER BY run_date DESC) AS rn
          FROM applied) WHERE rn = 1
)
SELECT patient_id, condition_type, gap_risk_score, high_risk_flag, scored_at
FROM gap_scores t
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.patient_id = t.patient_id AND l.condition_type = t.condition_type)
UNION ALL
SELECT * FROM latest
