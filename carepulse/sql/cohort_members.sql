-- uses: cohort_members
SELECT * FROM cohort_members
