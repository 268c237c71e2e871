-- uses: gaps_by_utilization_tier
SELECT * FROM gaps_by_utilization_tier
ORDER BY condition_type, gap_rate_pct DESC, utilization_tier
