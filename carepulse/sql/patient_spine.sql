-- uses: patient_spine
SELECT * FROM patient_spine
