-- uses: stage_observations
SELECT * FROM stage_observations
