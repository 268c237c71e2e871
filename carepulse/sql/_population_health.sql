-- uses: cohort_members
SELECT md5(state || '-' || condition_type || '-' || urban_rural_classification) AS cohort_id,
       state, condition_type, urban_rural_classification, patient_count, patient_count_65_plus,
       patients_with_open_gap, RRATIO(patients_with_open_gap, patient_count, 4) AS gap_rate,
       critical_gap_count, high_gap_count, avg_days_since_obs_gap_patients, total_ed_visits,
       avg_ed_visits_per_patient, total_ip_admissions, total_preventable_ed,
       RRATIO(total_preventable_ed, total_ed_visits, 4) AS preventable_ed_rate,
       high_utilizer_count, avg_chronic_conditions, avg_active_medications,
       TIMESTAMP '{run_ts}' AS _updated_at
FROM (
    SELECT CASE WHEN grouping(state) = 1 THEN 'ALL' ELSE coalesce(state, 'UNKNOWN') END AS state,
           CASE WHEN grouping(condition_type) = 1 THEN 'ALL' ELSE coalesce(condition_type, 'UNKNOWN') END AS condition_type,
           CASE WHEN grouping(urban_rural_classification) = 1 THEN 'ALL'
                ELSE coalesce(urban_rural_classification, 'UNKNOWN') END AS urban_rural_classification,
           count(DISTINCT patient_id) AS patient_count,
           count(DISTINCT CASE WHEN age_years >= 65 THEN patient_id END) AS patient_count_65_plus,
           count(DISTINCT CASE WHEN gap_flag THEN patient_id END) AS patients_with_open_gap,
           count(DISTINCT CASE WHEN risk_tier = 'critical' THEN patient_id END) AS critical_gap_count,
           count(DISTINCT CASE WHEN risk_tier = 'high' THEN patient_id END) AS high_gap_count,
           avg(CASE WHEN gap_flag THEN days_since_gap_obs END) AS avg_days_since_obs_gap_patients,
           CAST(sum(ed_visits_12mo) AS BIGINT) AS total_ed_visits,
           avg(ed_visits_12mo) AS avg_ed_visits_per_patient,
           CAST(sum(ip_admissions_12mo) AS BIGINT) AS total_ip_admissions,
           CAST(sum(preventable_ed_visits_12mo) AS BIGINT) AS total_preventable_ed,
           count(DISTINCT CASE WHEN is_ed_high_utilizer THEN patient_id END) AS high_utilizer_count,
           avg(n_chronic_conditions) AS avg_chronic_conditions,
           avg(n_active_medications) AS avg_active_medications
    FROM cohort_members
    GROUP BY GROUPING SETS ((state, condition_type, urban_rural_classification),
                            (condition_type, urban_rural_classification),
                            (state, condition_type), (condition_type))
)
