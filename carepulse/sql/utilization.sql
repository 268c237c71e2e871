-- uses: utilization
SELECT * FROM utilization
