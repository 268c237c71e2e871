-- uses: bundle_status
SELECT CASE WHEN grouping(bundle_id) = 0 THEN bundle_id END AS bundle_id,
       CASE WHEN grouping(bundle_id) = 0 THEN received_at END AS received_at,
       resource_type, count(*) AS n
FROM (SELECT bundle_id, received_at,
             unnest(json_extract_string(bundle, '$.entry[*].resource.resourceType')) AS resource_type
      FROM bundle_status WHERE readable)
WHERE resource_type IN ('Patient', 'Condition', 'Observation', 'Encounter', 'MedicationRequest')
GROUP BY GROUPING SETS ((bundle_id, received_at, resource_type), (resource_type))
