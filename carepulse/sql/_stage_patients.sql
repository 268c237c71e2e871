SELECT patient_id,
       CLEAN(family_name) AS last_name,
       CLEAN(given_name) AS first_name,
       PARSE_DATE(birth_date) AS birth_date,
       CAST(year(DATE '{as_of}') - year(PARSE_DATE(birth_date)) AS BIGINT) AS age_years,
       lower(gender) AS gender,
       CLEAN(postal_code) AS postal_code,
       substring(CLEAN(postal_code), 1, 3) AS zip3,
       CLEAN(city) AS city,
       upper(CLEAN(state)) AS state,
       CASE WHEN substring(postal_code, 1, 1) IN ('0', '1', '2', '3', '6', '7', '8', '9') THEN 'urban'
            WHEN substring(postal_code, 1, 1) IN ('4', '5') THEN 'suburban'
            ELSE 'rural' END AS urban_rural_classification,
       active,
       PARSE_TS(_ingested_at) AS _ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY patient_id
                                   ORDER BY PARSE_TS(_ingested_at) DESC NULLS LAST, _raw DESC) AS rn
      FROM patients)
WHERE rn = 1
