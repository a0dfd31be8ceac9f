WITH obj AS (
  SELECT bucket, path, any_value(size_bytes) AS size_bytes FROM objects GROUP BY bucket, path
),
pf AS (
  SELECT *, bucket AS challenge,
         CASE WHEN regexp_matches(path, '^evaluation/([^/]+)/[^/]+\.csv$') THEN 'holdout'
              WHEN regexp_matches(path, '^inference/([0-9]{4}-[0-9]{2}-[0-9]{2})/predictions/([^/]+)/[^/]+\.csv$')
                   AND try_cast(regexp_extract(path, '^inference/([^/]+)/', 1) AS DATE) IS NOT NULL
              THEN 'live' END AS stage,
         CASE WHEN regexp_matches(path, '^inference/([0-9]{4}-[0-9]{2}-[0-9]{2})/predictions/([^/]+)/[^/]+\.csv$')
              THEN try_cast(regexp_extract(path, '^inference/([^/]+)/', 1) AS DATE) END AS round_date,
         CASE WHEN regexp_matches(path, '^evaluation/([^/]+)/[^/]+\.csv$')
              THEN regexp_extract(path, '^evaluation/([^/]+)/', 1)
              ELSE regexp_extract(path, '^inference/[^/]+/predictions/([^/]+)/', 1) END AS user_id
  FROM obj
),
files AS (SELECT * FROM pf WHERE stage IS NOT NULL),
lines AS (
  SELECT l.bucket, l.path, l.line_no,
         list_transform(string_split(CASE WHEN ends_with(l.line, chr(13)) THEN substr(l.line, 1, length(l.line) - 1)
                                          ELSE l.line END, ','),
                        lambda f: regexp_replace(f, '^"(.*)"$', '\1')) AS f
  FROM submission_lines l JOIN files USING (bucket, path)
),
parts AS (
  SELECT bucket, path, line_no, f,
         CASE WHEN line_no <> 0 AND len(f) = 3 THEN f[1] END AS d,
         CASE WHEN line_no <> 0 AND len(f) = 3 THEN f[2] END AS t,
         CASE WHEN line_no <> 0 AND len(f) = 3 THEN f[3] END AS p
  FROM lines
),
flags AS (
  SELECT bucket, path, d, t,
         line_no = 0 AND f = ['OBS_DATE', 'Ticker', 'pred'] AS header_ok,
         line_no <> 0 AND len(f) <> 3 AS bad_shape,
         coalesce(d = '', false) AS undated,
         coalesce(d <> '' AND NOT (regexp_matches(d, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                                   AND try_cast(d AS DATE) IS NOT NULL), false) AS bad_date,
         coalesce(lower(p) IN ('', 'nan', 'na', 'null'), false) AS null_pred,
         coalesce(NOT lower(p) IN ('', 'nan', 'na', 'null')
                  AND NOT regexp_matches(p, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'), false) AS bad_pred,
         coalesce(regexp_matches(p, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                  AND (try_cast(p AS DOUBLE) < 0 OR try_cast(p AS DOUBLE) > 1), false) AS out_of_range
  FROM parts
),
dups AS (
  SELECT bucket, path, sum(n - 1) AS n_dup_keys
  FROM (SELECT bucket, path, d, t, count(*) AS n FROM flags WHERE d IS NOT NULL AND d <> '' GROUP BY ALL)
  GROUP BY ALL
),
stats AS (
  SELECT bucket, path, count(*) AS n_lines, bool_or(header_ok) AS header_ok,
         sum(bad_shape::INT) AS n_bad_shape, sum(undated::INT) AS n_undated, sum(bad_date::INT) AS n_bad_date,
         sum(null_pred::INT) AS n_null_pred, sum(bad_pred::INT) AS n_bad_pred,
         sum(out_of_range::INT) AS n_out_of_range
  FROM flags GROUP BY ALL
),
joined AS (
  SELECT f.challenge, f.path, f.size_bytes,
         coalesce(s.n_lines, 0) AS n_lines, coalesce(s.header_ok, false) AS header_ok,
         coalesce(s.n_bad_shape, 0) AS n_bad_shape, coalesce(s.n_undated, 0) AS n_undated,
         coalesce(s.n_bad_date, 0) AS n_bad_date, coalesce(s.n_null_pred, 0) AS n_null_pred,
         coalesce(s.n_bad_pred, 0) AS n_bad_pred, coalesce(s.n_out_of_range, 0) AS n_out_of_range,
         coalesce(k.n_dup_keys, 0) AS n_dup_keys,
         f.path = max(f.path) OVER (PARTITION BY f.challenge, f.stage, f.round_date, f.user_id) AS chosen
  FROM files f LEFT JOIN stats s USING (bucket, path) LEFT JOIN dups k USING (bucket, path)
),
reasoned AS (
  SELECT *, CASE WHEN n_lines = 0 THEN 'empty' WHEN NOT header_ok THEN 'header'
                 WHEN n_bad_shape > 0 THEN 'shape' WHEN n_bad_date > 0 THEN 'date'
                 WHEN n_bad_pred > 0 THEN 'pred' WHEN n_dup_keys > 0 THEN 'duplicate_key' END AS reason
  FROM joined
)
SELECT challenge, path, size_bytes, n_lines, header_ok, n_bad_shape, n_undated, n_bad_date, n_null_pred,
       n_bad_pred, n_out_of_range, n_dup_keys, chosen, reason, chosen AND reason IS NULL AS accepted
FROM reasoned
