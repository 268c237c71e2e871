-- uses: check_unique
SELECT * FROM check_unique
