-- uses: stage_encounters
SELECT * FROM stage_encounters WHERE is_last_12mo
