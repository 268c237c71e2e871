-- uses: required_properties
SELECT event, distinct_id, sent_at,
       CASE WHEN required IS NULL THEN 'unknown_event'
            WHEN len(missing) = 0 THEN 'valid' ELSE 'missing_properties' END AS status,
       missing
FROM (
    SELECT *, list_filter(required, lambda k: NOT list_contains(json_keys(properties), k)) AS missing
    FROM required_properties
)
