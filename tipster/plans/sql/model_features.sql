WITH raw AS (
  SELECT challenge, layer, obs_date, ticker, list_value(*COLUMNS('^(ret|range)_.*$')) AS f,
         target_variable AS label
  FROM panel
)
SELECT challenge, layer, obs_date, ticker,
       list_transform(f, lambda v: CASE WHEN v IS NULL OR isnan(v) THEN 0.0 ELSE v END) AS features, label
FROM raw
