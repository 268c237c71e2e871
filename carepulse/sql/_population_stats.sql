-- uses: utilization_counts
SELECT count(*) AS n_patients,
       round(quantile_cont(ed_visits_12mo, 0.5), 9) AS p50_ed,
       round(quantile_cont(ed_visits_12mo, 0.75), 9) AS p75_ed,
       round(quantile_cont(ed_visits_12mo, 0.9), 9) AS p90_ed,
       round(quantile_cont(ed_visits_12mo, 0.95), 9) AS p95_ed,
       round(quantile_cont(ip_admissions_12mo, 0.5), 9) AS p50_ip,
       round(quantile_cont(ip_admissions_12mo, 0.9), 9) AS p90_ip,
       avg(ed_visits_12mo) AS avg_ed,
       CASE WHEN count(*) > 1 THEN
           sqrt(CAST(count(*) * sum(CAST(ed_visits_12mo AS HUGEINT) * ed_visits_12mo)
                     - sum(CAST(ed_visits_12mo AS HUGEINT)) * sum(CAST(ed_visits_12mo AS HUGEINT)) AS DOUBLE)
                / CAST(CAST(count(*) AS HUGEINT) * (count(*) - 1) AS DOUBLE)) END AS stddev_ed
FROM utilization_counts
