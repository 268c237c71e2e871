-- uses: stage_observations
WITH readings AS (
    SELECT DISTINCT o.patient_id, o.loinc_code, o.observation_id, o.effective_datetime,
           o.value_quantity, m.condition_type
    FROM stage_observations o
    JOIN (VALUES ('4548-4', 'diabetes'), ('17856-6', 'diabetes'),
                 ('55284-4', 'hypertension'), ('8480-6', 'hypertension'), ('8462-4', 'hypertension'),
                 ('44249-1', 'depression_screening'), ('89204-2', 'depression_screening'))
         AS m(loinc_code, condition_type) ON o.loinc_code = m.loinc_code
    WHERE o.status = 'final' AND o.value_quantity IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY patient_id, loinc_code
                                 ORDER BY effective_datetime DESC, observation_id DESC,
                                          value_quantity DESC) AS rn
    FROM readings
)
SELECT patient_id, condition_type, loinc_code,
       max(CASE WHEN rn = 1 THEN value_quantity END) AS last_value,
       max(CASE WHEN rn = 1 THEN effective_datetime END) AS last_at,
       max(CASE WHEN rn = 2 THEN value_quantity END) AS previous_value,
       max(CASE WHEN rn = 2 THEN effective_datetime END) AS previous_at,
       max(CASE WHEN rn = 1 THEN value_quantity END)
         - max(CASE WHEN rn = 2 THEN value_quantity END) AS value_change
FROM ranked
WHERE rn <= 2
GROUP BY patient_id, condition_type, loinc_code
