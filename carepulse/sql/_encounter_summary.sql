-- uses: stage_encounters
SELECT patient_id,
       count(DISTINCT encounter_id) AS n_encounters_total,
       count(DISTINCT CASE WHEN in_window THEN encounter_id END) AS n_encounters_12mo,
       count(DISTINCT CASE WHEN in_window AND class_code = 'EMER' THEN encounter_id END) AS n_ed_visits_12mo,
       count(DISTINCT CASE WHEN in_window AND class_code = 'IMP' THEN encounter_id END) AS n_ip_visits_12mo,
       count(DISTINCT CASE WHEN in_window AND class_code = 'AMB' THEN encounter_id END) AS n_ambulatory_visits_12mo,
       max(period_start) AS last_encounter_date,
       CAST(date_diff('day', CAST(max(period_start) AS DATE), DATE '{as_of}') AS BIGINT) AS days_since_last_encounter,
       count(DISTINCT type_code) AS n_unique_encounter_types
FROM (SELECT *, period_start >= CAST(DATE '{as_of}' - INTERVAL 12 MONTH AS TIMESTAMP) AS in_window
      FROM stage_encounters)
GROUP BY patient_id
