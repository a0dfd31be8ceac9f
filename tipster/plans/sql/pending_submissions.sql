WITH models AS (
  SELECT DISTINCT bucket AS challenge, regexp_extract(path, '^artifacts/([^/]+)/.+', 1) AS user_id
  FROM objects WHERE regexp_matches(path, '^artifacts/([^/]+)/.+')
),
markers AS (
  SELECT DISTINCT regexp_extract(path, '^([^/]+)/active/active\.txt$', 1) AS challenge, bucket AS bucket_id
  FROM objects WHERE regexp_matches(path, '^([^/]+)/active/active\.txt$')
),
enrolled AS (
  SELECT m.challenge, m.user_id FROM models m JOIN user_registry r USING (user_id)
  WHERE EXISTS (SELECT 1 FROM markers k WHERE k.challenge = m.challenge AND k.bucket_id = r.bucket_id)
),
deliveries AS (
  SELECT DISTINCT bucket AS challenge,
         try_cast(regexp_extract(path, '^inference/([^/]+)/predictions/([^/]+)/[^/]+$', 1) AS DATE) AS round_date,
         regexp_extract(path, '^inference/([^/]+)/predictions/([^/]+)/[^/]+$', 2) AS user_id
  FROM objects
  WHERE regexp_matches(path, '^inference/([^/]+)/predictions/([^/]+)/[^/]+$')
    AND regexp_matches(regexp_extract(path, '^inference/([^/]+)/', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
),
latest AS (SELECT challenge, max(round_date) AS round_date FROM deliveries WHERE round_date IS NOT NULL GROUP BY ALL),
pending AS (
  SELECT e.challenge, l.round_date, e.user_id
  FROM enrolled e JOIN latest l USING (challenge)
  WHERE NOT EXISTS (SELECT 1 FROM deliveries d WHERE d.challenge = e.challenge
                      AND d.round_date = l.round_date AND d.user_id = e.user_id)
)
SELECT challenge, round_date, user_id, count(*) OVER (PARTITION BY challenge) AS n_pending FROM pending
