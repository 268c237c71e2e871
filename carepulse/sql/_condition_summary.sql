-- uses: stage_conditions
SELECT patient_id,
       count(DISTINCT condition_id) AS n_conditions_total,
       count(DISTINCT CASE WHEN is_chronic_condition THEN condition_id END) AS n_chronic_conditions,
       count(DISTINCT CASE WHEN clinical_status = 'active' THEN condition_id END) AS n_active_conditions,
       coalesce(bool_or(condition_category = 'diabetes_t2'), false) AS has_diabetes_t2,
       coalesce(bool_or(condition_category = 'diabetes_t1'), false) AS has_diabetes_t1,
       coalesce(bool_or(condition_category = 'hypertension'), false) AS has_hypertension,
       coalesce(bool_or(condition_category = 'mental_health'), false) AS has_mental_health_dx,
       coalesce(bool_or(condition_category = 'ckd'), false) AS has_ckd
FROM stage_conditions
GROUP BY patient_id
