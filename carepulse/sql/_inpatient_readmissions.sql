-- uses: utilization_window
SELECT patient_id,
       count(*) AS n_ip_stays,
       count(*) FILTER (WHERE prev_end IS NOT NULL AND prev_end >= period_start - INTERVAL 30 DAY) AS ip_30d_readmissions
FROM (SELECT patient_id, period_start,
             lag(period_end) OVER (PARTITION BY patient_id
                                   ORDER BY period_start, encounter_id, period_end ASC NULLS LAST,
                                            _ingested_at ASC NULLS LAST) AS prev_end
      FROM utilization_window WHERE class_code = 'IMP')
GROUP BY patient_id
