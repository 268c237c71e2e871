SELECT *, CASE WHEN json_valid(bundle) THEN json_type(bundle) = 'OBJECT' ELSE false END AS readable
FROM fhir_bundles
