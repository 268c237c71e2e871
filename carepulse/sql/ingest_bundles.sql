-- uses: ingest_status
SELECT * FROM ingest_status
