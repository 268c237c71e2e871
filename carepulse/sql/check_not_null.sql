-- uses: check_not_null
SELECT * FROM check_not_null
