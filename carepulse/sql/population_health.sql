-- uses: population_health
SELECT * FROM population_health
