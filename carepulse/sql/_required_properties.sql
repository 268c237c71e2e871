SELECT event, distinct_id, sent_at, properties,
       CASE event
           WHEN 'patient_record_retrieved' THEN ['patient_id', 'customer_id', 'source_hie_count', 'resource_types', 'total_resource_count', 'latency_ms', 'has_new_records']
           WHEN 'care_gap_flagged' THEN ['patient_id', 'customer_id', 'condition_type', 'days_since_obs', 'gap_type', 'risk_tier', 'ml_risk_score']
           WHEN 'fhir_query_executed' THEN ['customer_id', 'query_type', 'resource_type', 'record_count', 'duration_ms', 'cache_hit']
           WHEN 'document_consolidated' THEN ['patient_id', 'customer_id', 'source_count', 'dedup_removed', 'final_count', 'dedup_rate']
           WHEN 'dashboard_viewed' THEN ['customer_id', 'dashboard_type', 'patient_count', 'filter_applied']
           WHEN 'warehouse_export_triggered' THEN ['customer_id', 'export_type', 'record_count', 'destination', 'duration_ms']
       END AS required
FROM product_events
