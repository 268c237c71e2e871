-- uses: deduped_conditions
SELECT * FROM deduped_conditions
