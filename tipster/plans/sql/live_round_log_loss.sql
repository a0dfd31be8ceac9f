WITH {accepted},
pairs AS (
  SELECT a.challenge, a.round_date, a.user_id, t.target_variable AS y,
         least(greatest(a.pred, 1e-15), 1 - 1e-15) AS p
  FROM accepted a JOIN targets t
    ON t.challenge = a.challenge AND t.obs_date = a.obs_date AND t.ticker = a.ticker
  WHERE a.stage = 'live' AND a.pred IS NOT NULL AND t.target_variable IS NOT NULL
),
scores AS (
  SELECT challenge, round_date, user_id, count(*) AS n_pairs,
         -avg(y * ln(p) + (1 - y) * ln(1 - p)) AS log_loss
  FROM pairs GROUP BY ALL
),
keys AS (SELECT DISTINCT challenge, obs_date, ticker FROM targets WHERE target_variable IS NOT NULL)
SELECT s.challenge, s.round_date, s.user_id, s.n_pairs,
       (SELECT count(*) FROM keys k
         WHERE k.challenge = s.challenge AND k.obs_date = s.round_date
           AND NOT EXISTS (SELECT 1 FROM accepted a
                            WHERE a.stage = 'live' AND a.challenge = s.challenge
                              AND a.round_date = s.round_date AND a.user_id = s.user_id
                              AND a.obs_date = k.obs_date AND a.ticker = k.ticker
                              AND a.pred IS NOT NULL)) AS n_skipped,
       s.log_loss
FROM scores s
