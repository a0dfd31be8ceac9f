WITH base AS (SELECT challenge, layer, COLUMNS('^(ret|range)_.*$') FROM panel),
long AS (
  SELECT * FROM base UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS('^(ret|range)_.*$')))
),
n AS (SELECT challenge, layer, count(*) AS n_rows FROM panel GROUP BY ALL)
SELECT l.challenge, l.layer, l.feature, n.n_rows,
       count(*) FILTER (WHERE v IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(v)) AS n_nan,
       avg(v) FILTER (WHERE NOT isnan(v)) AS mean,
       stddev_samp(v) FILTER (WHERE NOT isnan(v)) AS stddev,
       min(v) FILTER (WHERE NOT isnan(v)) AS min,
       max(v) FILTER (WHERE NOT isnan(v)) AS max
FROM long l JOIN n USING (challenge, layer)
GROUP BY l.challenge, l.layer, l.feature, n.n_rows
