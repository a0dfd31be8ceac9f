WITH {accepted},
deliveries AS (
  SELECT DISTINCT bucket AS challenge,
         try_cast(regexp_extract(path, '^inference/([^/]+)/predictions/([^/]+)/[^/]+$', 1) AS DATE) AS round_date
  FROM objects
  WHERE regexp_matches(path, '^inference/([^/]+)/predictions/([^/]+)/[^/]+$')
    AND regexp_matches(regexp_extract(path, '^inference/([^/]+)/', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
),
latest AS (SELECT challenge, max(round_date) AS round_date FROM deliveries WHERE round_date IS NOT NULL GROUP BY ALL),
took_part AS (
  SELECT DISTINCT f.challenge, f.user_id FROM accepted_files f JOIN latest l USING (challenge, round_date)
  WHERE f.stage = 'live'
),
markers AS (
  SELECT DISTINCT regexp_extract(path, '^([^/]+)/active/active\.txt$', 1) AS challenge, bucket AS bucket_id
  FROM objects WHERE regexp_matches(path, '^([^/]+)/active/active\.txt$')
),
owners AS (SELECT bucket_id, min(user_id) AS user_id FROM user_registry GROUP BY ALL)
SELECT m.challenge, o.user_id, m.bucket_id
FROM markers m LEFT JOIN owners o USING (bucket_id)
WHERE NOT EXISTS (SELECT 1 FROM took_part t WHERE t.challenge = m.challenge AND t.user_id = o.user_id)
