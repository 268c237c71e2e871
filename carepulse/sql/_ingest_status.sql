-- uses: bundle_status
SELECT bundle_id, patient_id, received_at,
       CASE WHEN readable THEN 'loaded' ELSE 'rejected' END AS status,
       CAST(CASE WHEN readable THEN len(list_filter(types, lambda t: t = 'Patient')) ELSE 0 END AS BIGINT) AS n_patient,
       CAST(CASE WHEN readable THEN len(list_filter(types, lambda t: t = 'Condition')) ELSE 0 END AS BIGINT) AS n_condition,
       CAST(CASE WHEN readable THEN len(list_filter(types, lambda t: t = 'Observation')) ELSE 0 END AS BIGINT) AS n_observation,
       CAST(CASE WHEN readable THEN len(list_filter(types, lambda t: t = 'Encounter')) ELSE 0 END AS BIGINT) AS n_encounter,
       CAST(CASE WHEN readable THEN len(list_filter(types, lambda t: t = 'MedicationRequest')) ELSE 0 END AS BIGINT) AS n_medication_request
FROM (SELECT *, CASE WHEN readable
                     THEN coalesce(json_extract_string(bundle, '$.entry[*].resource.resourceType'), []) END AS types
      FROM bundle_status)
