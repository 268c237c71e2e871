-- uses: bundle_status
SELECT bundle_id, patient_id, source, received_at, bundle FROM bundle_status WHERE NOT readable
