-- uses: training_set
SELECT t.patient_id, t.condition_type,
       CASE WHEN t.age IS NULL THEN NULL WHEN sqrt(CAST(n_age * ss_age - s_age * s_age AS DOUBLE) / CAST(CAST(n_age AS HUGEINT) * n_age AS DOUBLE)) = 0 THEN 0.0 ELSE (t.age - (CAST(s_age AS DOUBLE) / n_age)) / sqrt(CAST(n_age * ss_age - s_age * s_age AS DOUBLE) / CAST(CAST(n_age AS HUGEINT) * n_age AS DOUBLE)) END AS z_age,
       CASE WHEN t.n_chronic_conditions IS NULL THEN NULL WHEN sqrt(CAST(n_n_chronic_conditions * ss_n_chronic_conditions - s_n_chronic_conditions * s_n_chronic_conditions AS DOUBLE) / CAST(CAST(n_n_chronic_conditions AS HUGEINT) * n_n_chronic_conditions AS DOUBLE)) = 0 THEN 0.0 ELSE (t.n_chronic_conditions - (CAST(s_n_chronic_conditions AS DOUBLE) / n_n_chronic_conditions)) / sqrt(CAST(n_n_chronic_conditions * ss_n_chronic_conditions - s_n_chronic_conditions * s_n_chronic_conditions AS DOUBLE) / CAST(CAST(n_n_chronic_conditions AS HUGEINT) * n_n_chronic_conditions AS DOUBLE)) END AS z_n_chronic_conditions,
       CASE WHEN t.n_ed_visits_12mo IS NULL THEN NULL WHEN sqrt(CAST(n_n_ed_visits_12mo * ss_n_ed_visits_12mo - s_n_ed_visits_12mo * s_n_ed_visits_12mo AS DOUBLE) / CAST(CAST(n_n_ed_visits_12mo AS HUGEINT) * n_n_ed_visits_12mo AS DOUBLE)) = 0 THEN 0.0 ELSE (t.n_ed_visits_12mo - (CAST(s_n_ed_visits_12mo AS DOUBLE) / n_n_ed_visits_12mo)) / sqrt(CAST(n_n_ed_visits_12mo * ss_n_ed_visits_12mo - s_n_ed_visits_12mo * s_n_ed_visits_12mo AS DOUBLE) / CAST(CAST(n_n_ed_visits_12mo AS HUGEINT) * n_n_ed_visits_12mo AS DOUBLE)) END AS z_n_ed_visits_12mo,
       CASE WHEN t.n_ip_visits_12mo IS NULL THEN NULL WHEN sqrt(CAST(n_n_ip_visits_12mo * ss_n_ip_visits_12mo - s_n_ip_visits_12mo * s_n_ip_visits_12mo AS DOUBLE) / CAST(CAST(n_n_ip_visits_12mo AS HUGEINT) * n_n_ip_visits_12mo AS DOUBLE)) = 0 THEN 0.0 ELSE (t.n_ip_visits_12mo - (CAST(s_n_ip_visits_12mo AS DOUBLE) / n_n_ip_visits_12mo)) / sqrt(CAST(n_n_ip_visits_12mo * ss_n_ip_visits_12mo - s_n_ip_visits_12mo * s_n_ip_visits_12mo AS DOUBLE) / CAST(CAST(n_n_ip_visits_12mo AS HUGEINT) * n_n_ip_visits_12mo AS DOUBLE)) END AS z_n_ip_visits_12mo,
       CASE WHEN t.days_since_last_encounter IS NULL THEN NULL WHEN sqrt(CAST(n_days_since_last_encounter * ss_days_since_last_encounter - s_days_since_last_encounter * s_days_since_last_encounter AS DOUBLE) / CAST(CAST(n_days_since_last_encounter AS HUGEINT) * n_days_since_last_encounter AS DOUBLE)) = 0 THEN 0.0 ELSE (t.days_since_last_encounter - (CAST(s_days_since_last_encounter AS DOUBLE) / n_days_since_last_encounter)) / sqrt(CAST(n_days_since_last_encounter * ss_days_since_last_encounter - s_days_since_last_encounter * s_days_since_last_encounter AS DOUBLE) / CAST(CAST(n_days_since_last_encounter AS HUGEINT) * n_days_since_last_encounter AS DOUBLE)) END AS z_days_since_last_encounter,
       CASE WHEN t.days_since_gap_obs IS NULL THEN NULL WHEN sqrt(CAST(n_days_since_gap_obs * ss_days_since_gap_obs - s_days_since_gap_obs * s_days_since_gap_obs AS DOUBLE) / CAST(CAST(n_days_since_gap_obs AS HUGEINT) * n_days_since_gap_obs AS DOUBLE)) = 0 THEN 0.0 ELSE (t.days_since_gap_obs - (CAST(s_days_since_gap_obs AS DOUBLE) / n_days_since_gap_obs)) / sqrt(CAST(n_days_since_gap_obs * ss_days_since_gap_obs - s_days_since_gap_obs * s_days_since_gap_obs AS DOUBLE) / CAST(CAST(n_days_since_gap_obs AS HUGEINT) * n_days_since_gap_obs AS DOUBLE)) END AS z_days_since_gap_obs,
       CASE WHEN t.n_active_medications IS NULL THEN NULL WHEN sqrt(CAST(n_n_active_medications * ss_n_active_medications - s_n_active_medications * s_n_active_medications AS DOUBLE) / CAST(CAST(n_n_active_medications AS HUGEINT) * n_n_active_medications AS DOUBLE)) = 0 THEN 0.0 ELSE (t.n_active_medications - (CAST(s_n_active_medications AS DOUBLE) / n_n_active_medications)) / sqrt(CAST(n_n_active_medications * ss_n_active_medications - s_n_active_medications * s_n_active_medications AS DOUBLE) / CAST(CAST(n_n_active_medications AS HUGEINT) * n_n_active_medications AS DOUBLE)) END AS z_n_active_medications,
       CASE WHEN t.n_unique_providers_12mo IS NULL THEN NULL WHEN sqrt(CAST(n_n_unique_providers_12mo * ss_n_unique_providers_12mo - s_n_unique_providers_12mo * s_n_unique_providers_12mo AS DOUBLE) / CAST(CAST(n_n_unique_providers_12mo AS HUGEINT) * n_n_unique_providers_12mo AS DOUBLE)) = 0 THEN 0.0 ELSE (t.n_unique_providers_12mo - (CAST(s_n_unique_providers_12mo AS DOUBLE) / n_n_unique_providers_12mo)) / sqrt(CAST(n_n_unique_providers_12mo * ss_n_unique_providers_12mo - s_n_unique_providers_12mo * s_n_unique_providers_12mo AS DOUBLE) / CAST(CAST(n_n_unique_providers_12mo AS HUGEINT) * n_n_unique_providers_12mo AS DOUBLE)) END AS z_n_unique_providers_12mo
FROM training_set t
CROSS JOIN (SELECT count(age) AS n_age, sum(CAST(age AS HUGEINT)) AS s_age, sum(CAST(age AS HUGEINT) * age) AS ss_age,
       count(n_chronic_conditions) AS n_n_chronic_conditions, sum(CAST(n_chronic_conditions AS HUGEINT)) AS s_n_chronic_conditions, sum(CAST(n_chronic_conditions AS HUGEINT) * n_chronic_conditions) AS ss_n_chronic_conditions,
       count(n_ed_visits_12mo) AS n_n_ed_visits_12mo, sum(CAST(n_ed_visits_12mo AS HUGEINT)) AS s_n_ed_visits_12mo, sum(CAST(n_ed_visits_12mo AS HUGEINT) * n_ed_visits_12mo) AS ss_n_ed_visits_12mo,
       count(n_ip_visits_12mo) AS n_n_ip_visits_12mo, sum(CAST(n_ip_visits_12mo AS HUGEINT)) AS s_n_ip_visits_12mo, sum(CAST(n_ip_visits_12mo AS HUGEINT) * n_ip_visits_12mo) AS ss_n_ip_visits_12mo,
       count(days_since_last_encounter) AS n_days_since_last_encounter, sum(CAST(days_since_last_encounter AS HUGEINT)) AS s_days_since_last_encounter, sum(CAST(days_since_last_encounter AS HUGEINT) * days_since_last_encounter) AS ss_days_since_last_encounter,
       count(days_since_gap_obs) AS n_days_since_gap_obs, sum(CAST(days_since_gap_obs AS HUGEINT)) AS s_days_since_gap_obs, sum(CAST(days_since_gap_obs AS HUGEINT) * days_since_gap_obs) AS ss_days_since_gap_obs,
       count(n_active_medications) AS n_n_active_medications, sum(CAST(n_active_medications AS HUGEINT)) AS s_n_active_medications, sum(CAST(n_active_medications AS HUGEINT) * n_active_medications) AS ss_n_active_medications,
       count(n_unique_providers_12mo) AS n_n_unique_providers_12mo, sum(CAST(n_unique_providers_12mo AS HUGEINT)) AS s_n_unique_providers_12mo, sum(CAST(n_unique_providers_12mo AS HUGEINT) * n_unique_providers_12mo) AS ss_n_unique_providers_12mo
            FROM training_set) s
