WITH score_rows AS (
    SELECT DISTINCT run_date, patient_id, condition_type, gap_risk_score,
           high_risk_flag = 1 AS flagged, scored_at
    FROM score_batches
), per_key AS (
    SELECT run_date, patient_id, condition_type, count(*) AS n_values, bool_or(flagged) AS flagged,
           sum(DISTINCT CAST(round(gap_risk_score * 10000) AS BIGINT)) AS score_units,
           count(DISTINCT CAST(round(gap_risk_score * 10000) AS BIGINT)) AS n_scores
    FROM score_rows
    GROUP BY run_date, patient_id, condition_type
), runs AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_run
    FROM (SELECT DISTINCT run_date FROM score_batches)
), cur AS (
    SELECT k.*, r.previous_run FROM per_key k JOIN runs r USING (run_date)
), prev AS (
    SELECT r.run_date, r.previous_run, k.patient_id, k.condition_type
    FROM per_key k JOIN runs r ON r.previous_run = k.run_date
), both_sides AS (
    SELECT coalesce(c.run_date, p.run_date) AS run_date,
           coalesce(c.previous_run, p.previous_run) AS previous_run,
           coalesce(c.condition_type, p.condition_type) AS condition_type,
           c.patient_id IS NOT NULL AS in_current, p.patient_id IS NOT NULL AS in_previous,
           c.n_values, c.flagged, c.score_units, c.n_scores
    FROM cur c FULL JOIN prev p
      ON c.run_date = p.run_date AND c.previous_run = p.previous_run
     AND c.patient_id = p.patient_id AND c.condition_type = p.condition_type
)
SELECT run_date, condition_type, previous_run,
       count(*) FILTER (WHERE in_current) AS n_keys,
       CASE WHEN previous_run IS NOT NULL
            THEN count(*) FILTER (WHERE in_current AND NOT in_previous) END AS n_new,
       CASE WHEN previous_run IS NOT NULL
            THEN count(*) FILTER (WHERE in_previous AND NOT in_current) END AS n_dropped,
       count(*) FILTER (WHERE n_values > 1) AS n_conflicting,
       count(*) FILTER (WHERE flagged) AS n_flagged,
       RRATIO(sum(score_units), sum(n_scores) * 10000, 4) AS mean_score
FROM both_sides
GROUP BY run_date, condition_type, previous_run
