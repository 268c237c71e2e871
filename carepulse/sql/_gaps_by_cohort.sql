-- uses: gaps_with_utilization
SELECT condition_type, urban_rural_classification,
       count(*) AS total_patients,
       count(*) FILTER (WHERE gap_flag) AS patients_with_gap,
       RRATIO(count(*) FILTER (WHERE gap_flag) * 100, count(*), 1) AS gap_rate_pct,
       RRATIO(sum(CASE WHEN gap_flag THEN days_since_gap_obs END),
              count(CASE WHEN gap_flag THEN days_since_gap_obs END), 0) AS avg_days_overdue,
       count(*) FILTER (WHERE risk_tier = 'critical') AS critical_gaps,
       RRATIO(sum(ed_visits_12mo), count(ed_visits_12mo), 2) AS avg_ed_visits,
       RRATIO(sum(CASE WHEN gap_flag THEN ed_visits_12mo END),
              count(CASE WHEN gap_flag THEN ed_visits_12mo END), 2) AS avg_ed_visits_gap_patients,
       RRATIO(sum(CASE WHEN NOT gap_flag THEN ed_visits_12mo END),
              count(CASE WHEN NOT gap_flag THEN ed_visits_12mo END), 2) AS avg_ed_visits_no_gap
FROM gaps_with_utilization
GROUP BY condition_type, urban_rural_classification
