-- uses: check_accepted_values
SELECT * FROM check_accepted_values
