-- uses: stage_medications
SELECT * FROM stage_medications
