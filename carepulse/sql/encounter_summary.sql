-- uses: encounter_summary
SELECT * FROM encounter_summary
