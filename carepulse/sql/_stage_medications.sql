SELECT medication_request_id, patient_id,
       lower(status) AS status,
       lower(intent) AS intent,
       CLEAN(rxnorm_code) AS rxnorm_code,
       CLEAN(medication_display) AS medication_display,
       PARSE_DATE(authored_on) AS authored_on,
       PARSE_DATE(authored_on) >= CAST(DATE '{as_of}' - INTERVAL 12 MONTH AS DATE) AS is_last_12mo,
       CLEAN(dosage_text) AS dosage_text,
       CASE WHEN lower(medication_display) LIKE '%metformin%' OR lower(medication_display) LIKE '%insulin%'
                 OR lower(medication_display) LIKE '%glipizide%' OR lower(medication_display) LIKE '%glimepiride%'
                 OR lower(medication_display) LIKE '%sitagliptin%' THEN 'antidiabetic'
            WHEN lower(medication_display) LIKE '%lisinopril%' OR lower(medication_display) LIKE '%amlodipine%'
                 OR lower(medication_display) LIKE '%losartan%' OR lower(medication_display) LIKE '%metoprolol%'
                 OR lower(medication_display) LIKE '%atenolol%' OR lower(medication_display) LIKE '%hydrochlorothiazide%'
                 THEN 'antihypertensive'
            WHEN lower(medication_display) LIKE '%atorvastatin%' OR lower(medication_display) LIKE '%rosuvastatin%'
                 OR lower(medication_display) LIKE '%simvastatin%' THEN 'statin'
            WHEN lower(medication_display) LIKE '%sertraline%' OR lower(medication_display) LIKE '%fluoxetine%'
                 OR lower(medication_display) LIKE '%escitalopram%' OR lower(medication_display) LIKE '%bupropion%'
                 OR lower(medication_display) LIKE '%venlafaxine%' THEN 'antidepressant'
            WHEN lower(medication_display) LIKE '%warfarin%' OR lower(medication_display) LIKE '%apixaban%'
                 OR lower(medication_display) LIKE '%rivaroxaban%' THEN 'anticoagulant'
            WHEN lower(medication_display) LIKE '%oxycodone%' OR lower(medication_display) LIKE '%hydrocodone%'
                 OR lower(medication_display) LIKE '%morphine%' OR lower(medication_display) LIKE '%tramadol%'
                 OR lower(medication_display) LIKE '%fentanyl%' THEN 'opioid'
            ELSE 'other' END AS medication_class,
       (lower(medication_display) LIKE '%benzodiazepine%' OR lower(medication_display) LIKE '%diazepam%'
        OR lower(medication_display) LIKE '%alprazolam%' OR lower(medication_display) LIKE '%lorazepam%'
        OR lower(medication_display) LIKE '%diphenhydramine%' OR lower(medication_display) LIKE '%zolpidem%'
        OR lower(medication_display) LIKE '%amitriptyline%') AS is_beers_criteria_med,
       PARSE_TS(_ingested_at) AS _ingested_at
FROM medication_requests
WHERE lower(intent) IN ('order', 'original-order', 'reflex-order', 'filler-order')
  AND lower(status) IN ('active', 'completed', 'stopped', 'on-hold')
