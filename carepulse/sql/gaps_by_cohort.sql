-- uses: gaps_by_cohort
SELECT * FROM gaps_by_cohort
ORDER BY gap_rate_pct DESC, condition_type, urban_rural_classification
