-- uses: stage_patients, stage_conditions, stage_observations, care_gaps, utilization
SELECT 'accepted_values:stage_patients.gender' AS check_id, CAST(gender AS VARCHAR) AS failing_value, count(*) AS n_rows
FROM stage_patients WHERE gender NOT IN ('male', 'female', 'other', 'unknown') GROUP BY gender
UNION ALL
SELECT 'accepted_values:stage_patients.urban_rural_classification', urban_rural_classification, count(*)
FROM stage_patients WHERE urban_rural_classification NOT IN ('urban', 'suburban', 'rural') GROUP BY 2
UNION ALL
SELECT 'accepted_values:stage_conditions.clinical_status', clinical_status, count(*)
FROM stage_conditions
WHERE clinical_status NOT IN ('active', 'recurrence', 'relapse', 'inactive', 'remission', 'resolved') GROUP BY 2
UNION ALL
SELECT 'accepted_values:stage_conditions.condition_category', condition_category, count(*)
FROM stage_conditions
WHERE condition_category NOT IN ('diabetes_t2', 'diabetes_t1', 'hypertension', 'mental_health', 'asthma_copd', 'ckd', 'other')
GROUP BY 2
UNION ALL
SELECT 'accepted_values:stage_observations.status', status, count(*)
FROM stage_observations
WHERE status NOT IN ('registered', 'preliminary', 'final', 'amended', 'corrected', 'cancelled', 'entered-in-error', 'unknown')
GROUP BY 2
UNION ALL
SELECT 'accepted_values:care_gaps.condition_type', condition_type, count(*)
FROM care_gaps WHERE condition_type NOT IN ('diabetes', 'hypertension', 'depression_screening') GROUP BY 2
UNION ALL
SELECT 'accepted_values:care_gaps.risk_tier', risk_tier, count(*)
FROM care_gaps WHERE risk_tier NOT IN ('critical', 'high', 'medium', 'low') GROUP BY 2
UNION ALL
SELECT 'accepted_values:utilization.utilization_tier', utilization_tier, count(*)
FROM utilization
WHERE utilization_tier NOT IN ('super_utilizer', 'high_utilizer', 'moderate_utilizer', 'low_utilizer', 'no_ed_visits')
GROUP BY 2
