WITH k AS (
  SELECT challenge, count(DISTINCT target_variable) AS k FROM panel
  WHERE layer = 'train' AND target_variable IS NOT NULL GROUP BY ALL HAVING count(DISTINCT target_variable) > 0
),
keys AS (
  SELECT DISTINCT challenge, obs_date, ticker FROM panel
  WHERE layer = 'holdout' AND obs_date IS NOT NULL AND ticker IS NOT NULL
),
draws AS (
  SELECT keys.*, k.k,
         CAST(('0x' || substr(md5(strftime(obs_date, '%Y-%m-%d') || '|' || ticker), 1, 8)) AS UBIGINT)
           / 4294967296.0 AS u
  FROM keys JOIN k USING (challenge)
),
variants AS (
  SELECT * FROM (VALUES (1, 0.05, 0.1), (1, 0.05, 0.3), (1, 0.1, 0.1), (1, 0.1, 0.3),
                        (-1, 0.05, 0.1), (-1, 0.05, 0.3), (-1, 0.1, 0.1), (-1, 0.1, 0.3))
    v(direction, intensity, fraction)
)
SELECT CAST(v.direction AS INTEGER) AS direction, CAST(v.intensity AS DOUBLE) AS intensity,
       CAST(v.fraction AS DOUBLE) AS fraction, d.challenge, d.obs_date, d.ticker,
       CASE WHEN d.u <= v.fraction THEN 1.0 / d.k + v.direction * v.intensity ELSE 1.0 / d.k END AS pred
FROM draws d, variants v
