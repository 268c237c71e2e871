-- uses: check_ranges
SELECT * FROM check_ranges
