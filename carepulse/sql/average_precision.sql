-- uses: evaluation_set
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows, CAST(coalesce(sum(pos), 0) AS BIGINT) AS n_positive,
       CASE WHEN sum(pos) > 0 THEN round(sum(pos * cum_pos / cum_n) / sum(pos), 4) END AS average_precision
FROM (SELECT score, pos, n,
             sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pos,
             sum(n) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_n
      FROM (SELECT gap_risk_score AS score, count(*) FILTER (WHERE label = 1) AS pos, count(*) AS n
            FROM evaluation_set GROUP BY gap_risk_score))
