-- uses: stage_conditions, deduped_conditions
SELECT 'document_consolidated' AS event, 'carepulse' AS distinct_id, s.patient_id,
       'carepulse' AS customer_id, s.source_count,
       s.source_count - coalesce(d.final_count, 0) AS dedup_removed,
       coalesce(d.final_count, 0) AS final_count,
       RRATIO(s.source_count - coalesce(d.final_count, 0), s.source_count, 3) AS dedup_rate
FROM (SELECT patient_id, count(*) AS source_count FROM stage_conditions GROUP BY patient_id) s
LEFT JOIN (SELECT patient_id, count(*) AS final_count FROM deduped_conditions GROUP BY patient_id) d
  USING (patient_id)
