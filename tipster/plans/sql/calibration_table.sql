WITH {accepted},
pairs AS (
  SELECT a.challenge, a.user_id, t.target_variable AS target, a.pred
  FROM accepted a JOIN targets t
    ON t.challenge = a.challenge AND t.obs_date = a.obs_date AND t.ticker = a.ticker
  WHERE a.stage = 'holdout' AND a.pred IS NOT NULL AND t.target_variable IS NOT NULL
)
SELECT challenge, user_id, CAST(least(greatest(floor(pred * 10), 0), 9) AS INTEGER) AS bin,
       count(*) AS n, avg(pred) AS mean_pred, avg(target) AS hit_rate,
       avg(pred) - avg(target) AS gap
FROM pairs GROUP BY ALL
