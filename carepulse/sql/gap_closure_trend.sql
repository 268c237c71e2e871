WITH named AS (
  SELECT DISTINCT *, lower(trim(gap_status)) AS status FROM gap_status_log
  WHERE lower(trim(gap_status)) IN ('open', 'closed')
), per_run AS (
  SELECT run_date, patient_id, condition_type, bool_or(status = 'open') AS is_open
  FROM named n
  WHERE logged_at = (SELECT max(logged_at) FROM named m WHERE m.run_date = n.run_date
                     AND m.patient_id = n.patient_id AND m.condition_type = n.condition_type)
  GROUP BY ALL
)
SELECT c.run_date, c.condition_type, count(*) FILTER (c.is_open) AS open_gaps,
       count(*) FILTER (NOT c.is_open AND p.is_open) AS closed_gaps
FROM per_run c ASOF LEFT JOIN per_run p
  ON c.patient_id = p.patient_id AND c.condition_type = p.condition_type AND c.run_date > p.run_date
GROUP BY ALL
