WITH obj AS (SELECT DISTINCT bucket, path, size_bytes, updated_at FROM objects),
files AS (
  SELECT bucket AS challenge, path, size_bytes, updated_at,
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
counted AS (
  SELECT *, count(*) OVER (PARTITION BY challenge, stage, round_date, user_id) AS n_files,
         path = max(path) OVER (PARTITION BY challenge, stage, round_date, user_id) AS chosen
  FROM files WHERE stage IS NOT NULL
)
SELECT challenge, stage, round_date, user_id, path, n_files, chosen, size_bytes, updated_at
FROM counted WHERE n_files >= 2
