-- uses: evaluation_set
SELECT CAST(0.65 AS DOUBLE) AS threshold, n AS n_test,
       coalesce(RRATIO(pos, n, 4), 0.0) AS prevalence,
       coalesce(RRATIO(tp, tp + fp, 4), 0.0) AS precision,
       coalesce(RRATIO(tp, tp + fn, 4), 0.0) AS recall,
       coalesce(RRATIO(2 * tp, 2 * tp + fp + fn, 4), 0.0) AS f1
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE high_risk_flag = 1 AND label = 1) AS tp,
             count(*) FILTER (WHERE high_risk_flag = 1 AND label <> 1) AS fp,
             count(*) FILTER (WHERE high_risk_flag <> 1 AND label = 1) AS fn
      FROM evaluation_set)
