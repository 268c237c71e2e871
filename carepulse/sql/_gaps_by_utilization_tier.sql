-- uses: gaps_with_utilization
SELECT condition_type, utilization_tier,
       count(*) AS patient_count,
       RRATIO(count(*) FILTER (WHERE gap_flag) * 100, count(*), 1) AS gap_rate_pct,
       RRATIO(sum(days_since_gap_obs), count(days_since_gap_obs), 0) AS avg_days_since_obs
FROM gaps_with_utilization
WHERE utilization_tier IS NOT NULL
GROUP BY condition_type, utilization_tier
