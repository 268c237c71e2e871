SELECT table_name, resource_id, _ingested_at, _raw, n_versions
FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, resource_id
                                 ORDER BY PARSE_TS(_ingested_at) DESC NULLS LAST, _raw DESC) AS rn,
           count(*) OVER (PARTITION BY table_name, resource_id) AS n_versions
    FROM (SELECT 'patients' AS table_name, patient_id AS resource_id, _ingested_at, _raw FROM patients
          UNION ALL SELECT 'conditions', condition_id, _ingested_at, _raw FROM conditions
          UNION ALL SELECT 'observations', observation_id, _ingested_at, _raw FROM observations
          UNION ALL SELECT 'encounters', encounter_id, _ingested_at, _raw FROM encounters
          UNION ALL SELECT 'medication_requests', medication_request_id, _ingested_at, _raw
                    FROM medication_requests)
)
WHERE rn = 1
