WITH models AS (
  SELECT DISTINCT bucket AS challenge, regexp_extract(path, '^artifacts/([^/]+)/.+', 1) AS user_id
  FROM objects WHERE regexp_matches(path, '^artifacts/([^/]+)/.+')
),
markers AS (
  SELECT DISTINCT regexp_extract(path, '^([^/]+)/active/active\.txt$', 1) AS challenge, bucket AS bucket_id
  FROM objects WHERE regexp_matches(path, '^([^/]+)/active/active\.txt$')
)
SELECT m.challenge, m.user_id, r.bucket_id,
       EXISTS (SELECT 1 FROM markers k WHERE k.challenge = m.challenge AND k.bucket_id = r.bucket_id) AS active
FROM models m JOIN user_registry r USING (user_id)
