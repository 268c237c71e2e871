-- uses: patient_spine, utilization_counts, population_stats
SELECT s.patient_id, s.age_years, s.gender, s.state, s.urban_rural_classification,
       s.n_chronic_conditions, s.has_diabetes_t2, s.has_hypertension, s.n_active_medications,
       coalesce(u.total_encounters_12mo, 0) AS total_encounters_12mo,
       coalesce(u.ed_visits_12mo, 0) AS ed_visits_12mo,
       coalesce(u.ip_admissions_12mo, 0) AS ip_admissions_12mo,
       coalesce(u.ambulatory_visits_12mo, 0) AS ambulatory_visits_12mo,
       coalesce(u.telehealth_visits_12mo, 0) AS telehealth_visits_12mo,
       coalesce(u.preventable_ed_visits_12mo, 0) AS preventable_ed_visits_12mo,
       coalesce(u.after_hours_visits_12mo, 0) AS after_hours_visits_12mo,
       coalesce(u.ip_30d_readmissions, 0) AS ip_30d_readmissions,
       u.avg_ip_los_hours, u.last_ed_date, u.last_ip_date,
       u.ed_visits_12mo >= p.p90_ed AS is_ed_high_utilizer,
       u.ed_visits_12mo >= p.p95_ed AS is_ed_super_utilizer,
       u.ip_admissions_12mo >= p.p90_ip AS is_ip_high_utilizer,
       CASE WHEN p.stddev_ed > 0 THEN round((u.ed_visits_12mo - p.avg_ed) / p.stddev_ed, 3) ELSE 0.0 END AS ed_visits_zscore,
       CASE WHEN u.ed_visits_12mo >= p.p95_ed THEN 'super_utilizer'
            WHEN u.ed_visits_12mo >= p.p90_ed THEN 'high_utilizer'
            WHEN u.ed_visits_12mo >= p.p75_ed THEN 'moderate_utilizer'
            WHEN u.ed_visits_12mo > 0 THEN 'low_utilizer'
            ELSE 'no_ed_visits' END AS utilization_tier,
       CASE WHEN u.ed_visits_12mo > 0 THEN RRATIO(u.preventable_ed_visits_12mo, u.ed_visits_12mo, 3) END AS preventable_ed_rate,
       TIMESTAMP '{run_ts}' AS _updated_at
FROM patient_spine s
LEFT JOIN utilization_counts u USING (patient_id)
CROSS JOIN population_stats p
