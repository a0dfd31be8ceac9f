WITH {accepted},
anyu AS (
  SELECT bucket AS challenge, count(DISTINCT regexp_extract(path, '^(artifacts|evaluation)/([^/]+)/', 2)) AS n_any
  FROM objects WHERE regexp_matches(path, '^(artifacts|evaluation)/([^/]+)/') GROUP BY ALL
),
models AS (
  SELECT DISTINCT bucket AS challenge, regexp_extract(path, '^artifacts/([^/]+)/.+', 1) AS user_id
  FROM objects WHERE regexp_matches(path, '^artifacts/([^/]+)/.+')
),
markers AS (
  SELECT DISTINCT regexp_extract(path, '^([^/]+)/active/active\.txt$', 1) AS challenge, bucket AS bucket_id
  FROM objects WHERE regexp_matches(path, '^([^/]+)/active/active\.txt$')
),
rp AS (
  SELECT m.challenge, m.user_id,
         EXISTS (SELECT 1 FROM markers k WHERE k.challenge = m.challenge AND k.bucket_id = r.bucket_id) AS active
  FROM models m JOIN user_registry r USING (user_id)
),
model_counts AS (SELECT challenge, count(*) AS n_model, count(*) FILTER (WHERE active) AS n_active FROM rp GROUP BY ALL),
objs AS (
  SELECT DISTINCT bucket AS challenge, bucket, path,
         regexp_extract(path, '^(artifacts|evaluation)/([^/]+)/', 1) AS kind,
         regexp_extract(path, '^(artifacts|evaluation)/([^/]+)/', 2) AS user_id,
         length(string_split(path, '/')[-1]) - length(replace(string_split(path, '/')[-1], '.', '')) = 1 AS counted
  FROM objects WHERE regexp_matches(path, '^(artifacts|evaluation)/([^/]+)/')
),
pred_files AS (SELECT * FROM objs WHERE kind = 'evaluation' AND counted),
plines AS (
  SELECT l.bucket, l.path, l.line_no,
         string_split(CASE WHEN ends_with(l.line, chr(13)) THEN substr(l.line, 1, length(l.line) - 1)
                           ELSE l.line END, ',') AS f
  FROM submission_lines l JOIN pred_files p USING (bucket, path)
),
file_checks AS (
  SELECT bucket, path,
         coalesce(bool_or(CASE WHEN line_no = 0 THEN len(f) = 3 END), false)
         AND coalesce(bool_or(CASE WHEN line_no = 0 THEN f = ['OBS_DATE', 'Ticker', 'pred'] END), false)
         AND NOT bool_or(line_no <> 0 AND (
             coalesce(f[1], '') IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None')
             OR coalesce(f[2], '') IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None')
             OR coalesce(f[3], '') IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None'))) AS ok
  FROM plines GROUP BY ALL
),
per_user AS (
  SELECT o.challenge, o.user_id,
         count(*) FILTER (WHERE o.kind = 'artifacts' AND o.counted) AS n_models,
         count(*) FILTER (WHERE o.kind = 'evaluation' AND o.counted) AS n_pred,
         coalesce(bool_and(coalesce(c.ok, false)) FILTER (WHERE o.kind = 'evaluation' AND o.counted), false) AS files_ok
  FROM objs o LEFT JOIN file_checks c USING (bucket, path) GROUP BY ALL
),
cert AS (SELECT challenge, count(*) FILTER (WHERE n_models >= 1 AND n_pred = 1 AND files_ok) AS n_certified
         FROM per_user GROUP BY ALL),
deliveries AS (
  SELECT DISTINCT bucket AS challenge,
         try_cast(regexp_extract(path, '^inference/([^/]+)/predictions/([^/]+)/[^/]+$', 1) AS DATE) AS round_date,
         regexp_extract(path, '^inference/([^/]+)/predictions/([^/]+)/[^/]+$', 2) AS user_id
  FROM objects
  WHERE regexp_matches(path, '^inference/([^/]+)/predictions/([^/]+)/[^/]+$')
    AND regexp_matches(regexp_extract(path, '^inference/([^/]+)/', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
),
latest AS (SELECT challenge, max(round_date) AS round_date FROM deliveries WHERE round_date IS NOT NULL GROUP BY ALL),
delivered AS (
  SELECT f.challenge, count(DISTINCT f.user_id) AS n_delivered
  FROM accepted_files f JOIN latest l USING (challenge, round_date) WHERE f.stage = 'live' GROUP BY ALL
),
pending AS (
  SELECT r.challenge, count(*) AS n_pending
  FROM rp r JOIN latest l USING (challenge)
  WHERE r.active AND NOT EXISTS (SELECT 1 FROM deliveries d WHERE d.challenge = r.challenge
                                   AND d.round_date = l.round_date AND d.user_id = r.user_id)
  GROUP BY ALL
),
names AS (SELECT challenge FROM anyu UNION SELECT challenge FROM model_counts)
SELECT n.challenge, coalesce(n_any, 0) AS n_any, coalesce(n_model, 0) AS n_model,
       coalesce(n_certified, 0) AS n_certified, coalesce(n_active, 0) AS n_active,
       coalesce(n_delivered, 0) AS n_delivered, coalesce(n_pending, 0) AS n_pending
FROM names n LEFT JOIN anyu USING (challenge) LEFT JOIN model_counts USING (challenge)
LEFT JOIN cert USING (challenge) LEFT JOIN delivered USING (challenge) LEFT JOIN pending USING (challenge)
