WITH arrived AS (
  SELECT 'patients' AS table_name, PARSE_DATE(_ingested_at) AS day FROM patients
  UNION ALL SELECT 'conditions', PARSE_DATE(_ingested_at) FROM conditions
  UNION ALL SELECT 'observations', PARSE_DATE(_ingested_at) FROM observations
  UNION ALL SELECT 'encounters', PARSE_DATE(_ingested_at) FROM encounters
  UNION ALL SELECT 'medication_requests', PARSE_DATE(_ingested_at) FROM medication_requests
), calendar AS (
  SELECT table_name, CAST(unnest(range(first, last + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT min(day) AS first, max(day) AS last FROM arrived),
       unnest(['patients', 'conditions', 'observations', 'encounters', 'medication_requests'])
       AS t(table_name)
), daily AS (
  SELECT c.table_name, c.day, count(a.day) AS n_rows
  FROM calendar c LEFT JOIN arrived a ON a.table_name = c.table_name AND a.day = c.day
  GROUP BY ALL
), week AS (
  SELECT d.table_name, d.day, d.n_rows, avg(b.n_rows) AS mean, stddev_samp(b.n_rows) AS deviation,
         count(b.day) AS days
  FROM daily d LEFT JOIN daily b
    ON b.table_name = d.table_name AND b.day BETWEEN d.day - 7 AND d.day - 1
  GROUP BY ALL
)
SELECT table_name, day, n_rows, CASE WHEN days = 7 THEN mean END AS expected_rows,
       CASE WHEN days = 7 THEN abs(n_rows - mean) > 3 * deviation + 1e-9 END AS is_anomaly
FROM week
UNION ALL
SELECT table_name, NULL, count(*), NULL, NULL FROM arrived WHERE day IS NULL GROUP BY table_name
