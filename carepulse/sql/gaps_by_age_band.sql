-- uses: gaps_with_utilization
SELECT condition_type, age_band,
       count(*) AS patient_count,
       RRATIO(count(*) FILTER (WHERE gap_flag) * 100, count(*), 1) AS gap_rate_pct,
       RRATIO(sum(n_chronic_conditions), count(n_chronic_conditions), 1) AS avg_comorbidities
FROM (SELECT *, CASE WHEN age_years < 35 THEN '<35'
                     WHEN age_years BETWEEN 35 AND 49 THEN '35–49'
                     WHEN age_years BETWEEN 50 AND 64 THEN '50–64'
                     WHEN age_years BETWEEN 65 AND 74 THEN '65–74'
                     ELSE '75+' END AS age_band
      FROM gaps_with_utilization)
GROUP BY condition_type, age_band
ORDER BY condition_type, gap_rate_pct DESC, age_band
