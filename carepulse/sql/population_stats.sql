-- uses: population_stats
SELECT * FROM population_stats
