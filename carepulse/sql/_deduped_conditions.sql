-- uses: stage_conditions
SELECT condition_id, patient_id, clinical_status, verification_status, code_system, condition_code,
       condition_display, icd10_code, snomed_code, icd10_chapter, onset_datetime, onset_month,
       recorded_date, is_chronic_condition, condition_category, source_hie_count,
       source_hie_count > 1 AS multi_hie_confirmed,
       CASE WHEN onset_month IS NOT NULL
            THEN patient_id || '|' || icd10_chapter || '|' || strftime(onset_month, '%Y-%m') END AS dedup_key,
       _ingested_at
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY patient_id, icd10_chapter, onset_month
                              ORDER BY length(icd10_code) DESC, onset_datetime ASC NULLS LAST,
                                       recorded_date ASC NULLS LAST, condition_id ASC NULLS LAST,
                                       _ingested_at DESC NULLS LAST, clinical_status ASC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY patient_id, icd10_chapter, onset_month) AS source_hie_count
    FROM (SELECT *, substring(icd10_code, 1, 3) AS icd10_chapter
          FROM stage_conditions WHERE icd10_code IS NOT NULL)
)
WHERE rn = 1
