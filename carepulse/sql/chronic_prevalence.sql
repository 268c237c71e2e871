-- uses: stage_patients, stage_conditions
WITH had AS (
  SELECT k.icd10_code, c.patient_id, bool_or(c.clinical_status IS NOT DISTINCT FROM 'active') AS active
  FROM stage_conditions c JOIN chronic_codes k ON left(c.icd10_code, 3) = k.icd10_code
  WHERE c.patient_id IN (SELECT patient_id FROM stage_patients)
  GROUP BY ALL
)
SELECT k.icd10_code, k.condition_name, k.condition_category, count(h.patient_id) AS n_patients,
       count(*) FILTER (h.active) AS n_active_patients,
       count(*) FILTER (EXISTS (SELECT 1 FROM had o WHERE o.patient_id = h.patient_id
                                AND o.icd10_code <> h.icd10_code)) AS n_with_others,
       count(h.patient_id) / (SELECT nullif(count(*), 0) FROM stage_patients) AS prevalence
FROM chronic_codes k LEFT JOIN had h ON h.icd10_code = k.icd10_code
GROUP BY k.icd10_code, k.condition_name, k.condition_category
