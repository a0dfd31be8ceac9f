WITH cand AS (
  SELECT bucket, path, line_no,
         CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS text
  FROM submission_lines
  WHERE regexp_matches(path, '^evaluation/([^/]+)/[^/]+\.csv$')
     OR (regexp_matches(path, '^inference/([0-9]{4}-[0-9]{2}-[0-9]{2})/predictions/([^/]+)/[^/]+\.csv$')
         AND try_cast(regexp_extract(path, '^inference/([^/]+)/', 1) AS DATE) IS NOT NULL)
),
fld AS (
  SELECT bucket, path, line_no,
         list_transform(string_split(text, ','), lambda f: regexp_replace(f, '^"(.*)"$', '\1')) AS f
  FROM cand WHERE line_no <> 0
),
chk AS (
  SELECT *, coalesce(len(f) = 3
                     AND (f[1] = '' OR (regexp_matches(f[1], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                                         AND try_cast(f[1] AS DATE) IS NOT NULL))
                     AND (f[3] = '' OR regexp_matches(f[3], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')),
                     false) AS ok
  FROM fld
),
bad AS (SELECT DISTINCT bucket, path FROM chk WHERE NOT ok)
SELECT c.bucket AS challenge, c.path, c.line_no,
       CASE WHEN f[1] <> '' THEN CAST(f[1] AS DATE) END AS obs_date, f[2] AS ticker,
       CASE WHEN f[3] <> '' THEN CAST(f[3] AS DOUBLE) END AS pred
FROM chk c WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.bucket = c.bucket AND b.path = c.path)
