-- uses: care_gaps, training_set
SELECT g.patient_id, g.condition_type,
       list_transform(c.genders, lambda v: CASE WHEN g.gender = v THEN CAST(1.0 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END) AS gender_onehot,
       list_transform(c.types, lambda v: CASE WHEN g.condition_type = v THEN CAST(1.0 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END) AS condition_type_onehot,
       list_transform(c.areas, lambda v: CASE WHEN g.urban_rural_classification = v THEN CAST(1.0 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END) AS urban_rural_onehot
FROM care_gaps g
CROSS JOIN (SELECT coalesce(list_sort(list_distinct(list(gender) FILTER (WHERE gender IS NOT NULL))), []) AS genders,
                   coalesce(list_sort(list_distinct(list(condition_type) FILTER (WHERE condition_type IS NOT NULL))), []) AS types,
                   coalesce(list_sort(list_distinct(list(urban_rural_classification) FILTER (WHERE urban_rural_classification IS NOT NULL))), []) AS areas
            FROM training_set) c
WHERE g.days_since_gap_obs >= 30
