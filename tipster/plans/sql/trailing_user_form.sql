WITH {accepted},
pairs AS (
  SELECT a.challenge, a.round_date, a.user_id, t.target_variable AS y,
         least(greatest(a.pred, 1e-15), 1 - 1e-15) AS p
  FROM accepted a JOIN targets t
    ON t.challenge = a.challenge AND t.obs_date = a.obs_date AND t.ticker = a.ticker
  WHERE a.stage = 'live' AND a.pred IS NOT NULL AND t.target_variable IS NOT NULL
),
scores AS (
  SELECT challenge, round_date, user_id, -avg(y * ln(p) + (1 - y) * ln(1 - p)) AS log_loss
  FROM pairs GROUP BY ALL
),
rounds AS (
  SELECT challenge, round_date, dense_rank() OVER (PARTITION BY challenge ORDER BY round_date) AS k
  FROM (SELECT DISTINCT challenge, round_date FROM scores)
),
numbered AS (SELECT s.*, r.k FROM scores s JOIN rounds r USING (challenge, round_date))
SELECT a.challenge, a.round_date, a.user_id, CAST(count(*) AS INTEGER) AS n_rounds,
       avg(b.log_loss) AS form, min(b.log_loss) AS best
FROM numbered a JOIN numbered b
  ON b.challenge = a.challenge AND b.user_id = a.user_id AND b.k BETWEEN a.k - 3 AND a.k
GROUP BY a.challenge, a.round_date, a.user_id
