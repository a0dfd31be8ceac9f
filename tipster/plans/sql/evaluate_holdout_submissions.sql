WITH {accepted},
preds AS (SELECT * FROM accepted WHERE stage = 'holdout' AND pred IS NOT NULL),
known AS (SELECT * FROM targets WHERE target_variable IS NOT NULL),
scores AS (
  SELECT p.challenge, p.user_id, count(*) AS n_pairs,
         -avg(k.target_variable * ln(least(greatest(p.pred, 1e-15), 1 - 1e-15))
              + (1 - k.target_variable) * ln(1 - least(greatest(p.pred, 1e-15), 1 - 1e-15))) AS log_loss
  FROM preds p JOIN known k
    ON k.challenge = p.challenge AND k.obs_date = p.obs_date AND k.ticker = p.ticker
  GROUP BY ALL
),
n_pred AS (SELECT challenge, user_id, count(*) AS n_predicted FROM preds GROUP BY ALL),
n_tgt AS (
  SELECT d.challenge, d.user_id, count(*) AS n_targets
  FROM (SELECT DISTINCT challenge, user_id, obs_date FROM preds) d
  JOIN (SELECT DISTINCT challenge, obs_date, ticker FROM known) k
    ON k.challenge = d.challenge AND k.obs_date = d.obs_date
  GROUP BY ALL
)
SELECT s.challenge, s.user_id, s.n_pairs, n.n_predicted, coalesce(t.n_targets, 0) AS n_targets,
       s.log_loss
FROM scores s JOIN n_pred n USING (challenge, user_id) LEFT JOIN n_tgt t USING (challenge, user_id)
