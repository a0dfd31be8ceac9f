WITH fields AS (
  SELECT bucket, path, line_no,
         list_transform(string_split(regexp_replace(line, '\r$', ''), ','), lambda f: regexp_replace(f, '^"(.*)"$', '\1')) AS f
  FROM forecast_lines
),
series AS (
  SELECT bucket, try_cast(f[1] AS TIMESTAMP) AS at, try_cast(f[6] AS BIGINT) AS y
  FROM fields
  WHERE path = 'data/series.csv' AND line_no > 0 AND len(f) = 6
    AND regexp_full_match(f[1], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND regexp_full_match(f[6], '[+-]?\d+')
),
located AS (
  SELECT *, regexp_extract(path, '^evaluation/([^/]+)/[^/]+\.csv$', 1) AS user_id,
         lower(f[2]) IN ('', 'nan', 'na', 'null') AS missing,
         regexp_full_match(f[2], '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AS number
  FROM fields WHERE regexp_full_match(path, 'evaluation/[^/]+/[^/]+\.csv')
),
chosen AS (SELECT bucket, max(path) AS path FROM located GROUP BY bucket, user_id),
good AS (
  SELECT bucket, path FROM located SEMI JOIN chosen USING (bucket, path) GROUP BY bucket, path
  HAVING bool_or(line_no = 0 AND f = ['Ref_DateTime', 'pred'])
     AND coalesce(bool_and(len(f) = 2 AND (missing OR number) AND (f[1] = '' OR (
           regexp_full_match(f[1], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND try_cast(f[1] AS TIMESTAMP) IS NOT NULL)))
         FILTER (line_no > 0), true)
     AND count(*) FILTER (line_no > 0 AND f[1] <> '') = count(DISTINCT f[1]) FILTER (line_no > 0 AND f[1] <> '')
)
SELECT l.bucket AS challenge, l.user_id, count(*) AS n_pairs,
       avg(abs(s.y - CAST(l.f[2] AS DOUBLE)) / greatest(abs(s.y), 2.220446049250313e-16)) AS mape
FROM located l SEMI JOIN good g USING (bucket, path)
JOIN series s ON s.bucket = l.bucket AND s.at = try_cast(l.f[1] AS TIMESTAMP)
WHERE l.line_no > 0 AND l.number AND s.y IS NOT NULL
GROUP BY ALL
