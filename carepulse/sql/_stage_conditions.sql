SELECT condition_id, patient_id, clinical_status, verification_status, code_system, condition_code,
       condition_display, icd10_code, snomed_code, onset_datetime, onset_month, recorded_date,
       _ingested_at,
       CASE WHEN icd10_code IS NOT NULL
            THEN icd10_code IN (SELECT icd10_code FROM chronic_codes) END AS is_chronic_condition,
       CASE WHEN icd10_code LIKE 'E11%' THEN 'diabetes_t2'
            WHEN icd10_code LIKE 'E10%' THEN 'diabetes_t1'
            WHEN icd10_code LIKE 'I10%' THEN 'hypertension'
            WHEN icd10_code LIKE 'F3%' THEN 'mental_health'
            WHEN icd10_code LIKE 'J4%' THEN 'asthma_copd'
            WHEN icd10_code LIKE 'N18%' THEN 'ckd'
            ELSE 'other' END AS condition_category
FROM (
    SELECT condition_id, patient_id,
           lower(clinical_status) AS clinical_status,
           lower(verification_status) AS verification_status,
           upper(code_system) AS code_system,
           code AS condition_code,
           display AS condition_display,
           CASE WHEN upper(code_system) LIKE '%ICD-10%' OR upper(code_system) LIKE '%ICD10%' THEN code END AS icd10_code,
           CASE WHEN upper(code_system) LIKE '%SNOMED%' THEN code END AS snomed_code,
           PARSE_TS(onset_datetime) AS onset_datetime,
           CAST(date_trunc('month', PARSE_TS(onset_datetime)) AS DATE) AS onset_month,
           PARSE_DATE(recorded_date) AS recorded_date,
           PARSE_TS(_ingested_at) AS _ingested_at
    FROM conditions
    WHERE lower(clinical_status) IN ('active', 'recurrence', 'relapse', 'inactive', 'remission', 'resolved')
      AND lower(verification_status) IS NOT NULL
      AND lower(verification_status) NOT IN ('entered-in-error', 'refuted')
)
