-- uses: evaluation_set
SELECT CAST(sum(pos) + sum(neg) AS BIGINT) AS n_rows, CAST(sum(pos) AS BIGINT) AS n_positive,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN RRATIO(sum(pos * (2 * neg_below + neg)), 2 * sum(pos) * sum(neg), 4) END AS roc_auc
FROM (SELECT score, pos, neg,
             coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
      FROM (SELECT gap_risk_score AS score, count(*) FILTER (WHERE label = 1) AS pos,
                   count(*) FILTER (WHERE label <> 1) AS neg
            FROM evaluation_set GROUP BY gap_risk_score))
