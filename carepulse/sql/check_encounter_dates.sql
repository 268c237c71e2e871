-- uses: check_encounter_dates
SELECT * FROM check_encounter_dates
