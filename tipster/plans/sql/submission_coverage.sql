WITH {accepted},
scope AS (
  SELECT DISTINCT p.challenge, p.obs_date, m.yahoo_ticker AS ticker
  FROM perimeter p JOIN ticker_map m ON m.bloomberg_ticker = p.ticker
  WHERE m.yahoo_ticker IS NOT NULL
),
predicted AS (
  SELECT DISTINCT challenge, round_date, user_id, obs_date, ticker
  FROM accepted WHERE stage = 'live' AND pred IS NOT NULL
),
users AS (SELECT DISTINCT challenge, round_date, user_id FROM accepted_files WHERE stage = 'live'),
n_scope AS (SELECT challenge, obs_date AS round_date, count(*) AS n_scope FROM scope GROUP BY ALL),
n_pred AS (SELECT challenge, round_date, user_id, count(*) AS n_predicted FROM predicted GROUP BY ALL),
n_cov AS (
  SELECT p.challenge, p.round_date, p.user_id, count(*) AS n_covered
  FROM predicted p JOIN scope s
    ON s.challenge = p.challenge AND s.obs_date = p.round_date
   AND s.obs_date = p.obs_date AND s.ticker = p.ticker
  GROUP BY ALL
)
SELECT u.challenge, u.round_date, u.user_id,
       coalesce(n_predicted, 0) AS n_predicted, coalesce(n_scope, 0) AS n_scope,
       coalesce(n_covered, 0) AS n_covered,
       CASE WHEN coalesce(n_scope, 0) > 0 THEN coalesce(n_covered, 0) / n_scope END AS coverage
FROM users u
LEFT JOIN n_pred USING (challenge, round_date, user_id)
LEFT JOIN n_scope USING (challenge, round_date)
LEFT JOIN n_cov USING (challenge, round_date, user_id)
