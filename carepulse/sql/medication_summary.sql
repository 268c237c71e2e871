-- uses: medication_summary
SELECT * FROM medication_summary
