SELECT CAST(row_number() OVER (ORDER BY last_ingested_at ASC NULLS FIRST, patient_id) AS INTEGER) AS rank,
       patient_id, last_ingested_at
FROM (SELECT patient_id, max(PARSE_TS(_ingested_at)) AS last_ingested_at
      FROM patients GROUP BY patient_id)
WHERE last_ingested_at IS NULL OR last_ingested_at < TIMESTAMP '{run_ts}' - INTERVAL 23 HOUR
ORDER BY last_ingested_at ASC NULLS FIRST, patient_id
LIMIT 5000
