-- uses: care_gaps
SELECT * FROM care_gaps
