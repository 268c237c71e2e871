SELECT * FROM (
    SELECT encounter_id, patient_id,
           lower(status) AS status,
           upper(CLEAN(class_code)) AS class_code,
           CLEAN(class_display) AS class_display,
           CLEAN(type_code) AS type_code,
           CLEAN(type_display) AS type_display,
           PARSE_TS(period_start) AS period_start,
           PARSE_TS(period_end) AS period_end,
           CAST(PARSE_TS(period_start) AS DATE) AS encounter_date,
           CAST(date_diff('day', CAST(PARSE_TS(period_start) AS DATE), CAST(PARSE_TS(period_end) AS DATE)) * 24
                + hour(PARSE_TS(period_end)) - hour(PARSE_TS(period_start)) AS BIGINT) AS encounter_length_hours,
           dayofweek(PARSE_TS(period_start)) IN (0, 6) AS is_weekend_encounter,
           (hour(PARSE_TS(period_start)) BETWEEN 18 AND 23 OR hour(PARSE_TS(period_start)) BETWEEN 0 AND 6) AS is_after_hours,
           (upper(class_code) = 'EMER' AND NOT (lower(type_display) LIKE '%trauma%')
            AND NOT (lower(type_display) LIKE '%cardiac arrest%')) AS is_potentially_preventable_ed,
           CAST(PARSE_TS(period_start) AS DATE) >= CAST(DATE '{as_of}' - INTERVAL 12 MONTH AS DATE) AS is_last_12mo,
           PARSE_TS(_ingested_at) AS _ingested_at
    FROM encounters
)
WHERE status = 'finished' AND period_start IS NOT NULL
