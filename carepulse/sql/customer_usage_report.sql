-- uses: required_properties
WITH sent AS (
  SELECT DISTINCT * FROM required_properties WHERE required IS NOT NULL
), typed AS (
  SELECT properties ->> 'customer_id' AS customer_id,
         CAST(date_trunc('month', sent_at) AS DATE) AS month, event,
         len(list_filter(required, lambda k: NOT list_contains(json_keys(properties), k))) > 0 AS incomplete,
         CASE WHEN event = 'patient_record_retrieved' THEN properties ->> 'patient_id' END AS patient,
         CASE WHEN event = 'fhir_query_executed' AND json_type(properties, 'cache_hit') = 'BOOLEAN'
              THEN CAST(properties ->> 'cache_hit' AS BOOLEAN) END AS hit,
         CASE WHEN event = 'patient_record_retrieved'
               AND json_type(properties, 'latency_ms') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(properties ->> 'latency_ms' AS DOUBLE) END AS latency
  FROM sent
)
SELECT customer_id, month, count(*) AS n_events, count(*) FILTER (incomplete) AS n_incomplete,
       count(DISTINCT patient) AS n_patients,
       count(*) FILTER (event = 'fhir_query_executed') AS n_queries,
       avg(CAST(hit AS INTEGER)) AS cache_hit_rate,
       list_sort(list(latency) FILTER (latency IS NOT NULL))[
         (95 * count(latency) + 99) // 100] AS p95_latency_ms
FROM typed
GROUP BY ALL
