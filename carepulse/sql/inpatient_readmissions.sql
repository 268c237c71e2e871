-- uses: inpatient_readmissions
SELECT * FROM inpatient_readmissions
