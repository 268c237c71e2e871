SELECT encounter_id, patient_id, period_start, _ingested_at
FROM encounters
WHERE lower(status) = 'finished' AND PARSE_TS(period_start) IS NULL
