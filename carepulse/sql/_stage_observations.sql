SELECT * FROM (
    SELECT observation_id, patient_id,
           lower(status) AS status,
           CLEAN(loinc_code) AS loinc_code,
           CLEAN(display) AS display,
           PARSE_TS(effective_datetime) AS effective_datetime,
           CAST(PARSE_TS(effective_datetime) AS DATE) AS effective_date,
           TRY_CAST(replace(value_quantity, ' ', '') AS DOUBLE) AS value_quantity,
           CLEAN(value_unit) AS value_unit,
           CLEAN(value_code) AS value_code,
           CLEAN(value_display) AS value_display,
           upper(CLEAN(interpretation)) AS interpretation_code,
           CASE WHEN loinc_code IN ('4548-4', '17856-6') THEN 'hba1c'
                WHEN loinc_code IN ('55284-4', '8480-6', '8462-4') THEN 'blood_pressure'
                WHEN loinc_code IN ('44249-1', '89204-2') THEN 'depression_screening'
                WHEN loinc_code LIKE '718-%' THEN 'sdoh_screening'
                WHEN value_unit IN ('mg/dL', 'mmol/L', 'g/dL') THEN 'lab_result'
                WHEN value_unit IN ('mm[Hg]', 'bpm', 'kg', 'cm') THEN 'vital_sign'
                ELSE 'other' END AS observation_category,
           PARSE_TS(_ingested_at) AS _ingested_at
    FROM observations
)
WHERE status IS NOT NULL AND status NOT IN ('entered-in-error', 'cancelled')
  AND effective_datetime IS NOT NULL
