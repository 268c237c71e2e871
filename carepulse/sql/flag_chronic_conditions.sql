-- uses: stage_conditions
SELECT c.condition_id, c.patient_id, c.icd10_code,
       CASE WHEN c.icd10_code IS NOT NULL THEN e.icd10_code IS NOT NULL END AS is_chronic_exact,
       CASE WHEN c.icd10_code IS NOT NULL THEN p.icd10_code IS NOT NULL END AS is_chronic_prefix,
       p.condition_category AS chronic_category
FROM stage_conditions c
LEFT JOIN (SELECT DISTINCT icd10_code FROM chronic_codes) e ON e.icd10_code = c.icd10_code
LEFT JOIN (SELECT icd10_code, min(condition_category) AS condition_category
           FROM chronic_codes GROUP BY icd10_code) p ON p.icd10_code = substring(c.icd10_code, 1, 3)
