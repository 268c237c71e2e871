-- uses: stage_patients
SELECT * FROM stage_patients
