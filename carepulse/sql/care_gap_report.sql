-- uses: gaps_by_cohort, gaps_by_utilization_tier
SELECT analysis_type, condition_type, segment, patient_count, patients_with_gap, gap_rate_pct,
       avg_days_overdue, critical_gaps, avg_ed_visits, avg_ed_visits_gap_patients,
       avg_ed_visits_no_gap, avg_days_since_obs
FROM (
    SELECT 'by_cohort' AS analysis_type, condition_type, urban_rural_classification AS segment,
           total_patients AS patient_count, patients_with_gap, gap_rate_pct, avg_days_overdue,
           critical_gaps, avg_ed_visits, avg_ed_visits_gap_patients, avg_ed_visits_no_gap,
           CAST(NULL AS DOUBLE) AS avg_days_since_obs, 0 AS part
    FROM gaps_by_cohort
    UNION ALL
    SELECT 'by_utilization_tier', condition_type, utilization_tier, patient_count,
           CAST(NULL AS BIGINT), gap_rate_pct, CAST(NULL AS DOUBLE), CAST(NULL AS BIGINT),
           CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), avg_days_since_obs, 1
    FROM gaps_by_utilization_tier
)
ORDER BY part, CASE WHEN part = 1 THEN condition_type END, gap_rate_pct DESC, condition_type, segment
