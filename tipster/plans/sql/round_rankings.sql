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
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY challenge, round_date
                              ORDER BY CAST(printf('%.11e', log_loss) AS DOUBLE)) AS INTEGER) AS rank,
         count(*) OVER (PARTITION BY challenge, round_date) AS n_players
  FROM scores
)
SELECT challenge, round_date, user_id, log_loss, rank, n_players,
       (rank - 1) / n_players AS percentile
FROM ranked
