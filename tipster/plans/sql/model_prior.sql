WITH prior AS (
  SELECT challenge, avg(target_variable) AS pred FROM panel
  WHERE layer = 'train' AND target_variable IS NOT NULL GROUP BY ALL
)
SELECT h.challenge, h.obs_date, h.ticker, p.pred
FROM (SELECT DISTINCT challenge, obs_date, ticker FROM panel
      WHERE layer = 'holdout' AND obs_date IS NOT NULL AND ticker IS NOT NULL) h
JOIN prior p USING (challenge)
