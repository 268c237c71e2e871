-- uses: utilization_counts
SELECT * FROM utilization_counts
