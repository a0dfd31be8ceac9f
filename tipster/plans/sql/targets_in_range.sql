WITH {accepted},
spans AS (
  SELECT challenge, stage, round_date, min(obs_date) AS lo, max(obs_date) AS hi
  FROM accepted GROUP BY ALL
)
SELECT s.challenge, s.stage, s.round_date, t.obs_date, t.ticker, t.target_variable
FROM spans s JOIN targets t ON t.challenge = s.challenge AND t.obs_date BETWEEN s.lo AND s.hi
