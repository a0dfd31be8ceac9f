WITH {accepted},
live AS (SELECT * FROM accepted WHERE stage = 'live' AND pred IS NOT NULL)
SELECT a.challenge, a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_common,
       count(*) FILTER (a.pred = b.pred) AS n_equal,
       CASE WHEN min(a.pred) < max(a.pred) AND min(b.pred) < max(b.pred) THEN corr(a.pred, b.pred) END AS correlation
FROM live a JOIN live b
  ON a.challenge = b.challenge AND a.round_date = b.round_date AND a.obs_date = b.obs_date
 AND a.ticker = b.ticker AND a.user_id < b.user_id
GROUP BY ALL
