WITH {accepted}
SELECT a.challenge, a.stage, a.round_date, a.user_id, a.obs_date, a.ticker,
       t.target_variable AS target, a.pred
FROM accepted a JOIN targets t
  ON t.challenge = a.challenge AND t.obs_date = a.obs_date AND t.ticker = a.ticker
WHERE a.pred IS NOT NULL AND t.target_variable IS NOT NULL
