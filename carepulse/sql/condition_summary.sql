-- uses: condition_summary
SELECT * FROM condition_summary
