-- uses: stage_encounters
SELECT * FROM stage_encounters
