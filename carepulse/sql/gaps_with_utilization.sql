-- uses: gaps_with_utilization
SELECT * FROM gaps_with_utilization
