WITH challenges AS (
  SELECT DISTINCT bucket AS challenge FROM objects
  WHERE starts_with(path, 'artifacts/') OR starts_with(path, 'evaluation/') OR starts_with(path, 'inference/')
),
markers AS (
  SELECT DISTINCT regexp_extract(path, '^([^/]+)/active/active\.txt$', 1) AS challenge, bucket AS bucket_id
  FROM objects WHERE regexp_matches(path, '^([^/]+)/active/active\.txt$')
),
candidates AS (
  SELECT c.challenge, r.* FROM challenges c, user_registry r
  WHERE r.deleted_on IS NULL
    AND NOT EXISTS (SELECT 1 FROM markers k WHERE k.challenge = c.challenge AND k.bucket_id = r.bucket_id)
)
SELECT challenge, user_email,
       arg_max(username, (created_on, user_id)) AS username,
       arg_max(bucket_id, (created_on, user_id)) AS bucket_id
FROM candidates GROUP BY ALL
