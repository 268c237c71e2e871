-- uses: stage_conditions
SELECT * FROM stage_conditions
