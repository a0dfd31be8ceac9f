WITH live AS (
  SELECT DISTINCT bucket, path, updated_at,
         try_cast(regexp_extract(path, '^inference/([^/]+)/predictions/([^/]+)/[^/]+$', 1) AS DATE) AS round_date,
         regexp_extract(path, '^inference/([^/]+)/predictions/([^/]+)/[^/]+$', 2) AS user_id
  FROM objects
  WHERE regexp_matches(path, '^inference/([^/]+)/predictions/([^/]+)/[^/]+$')
    AND regexp_matches(regexp_extract(path, '^inference/([^/]+)/', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
)
SELECT bucket AS challenge, round_date, user_id, path, updated_at,
       CAST(floor(epoch_us(updated_at - (round_date + INTERVAL 2 DAY + INTERVAL 19 HOUR)) / 60000000) AS BIGINT)
         AS minutes_late
FROM live
WHERE round_date IS NOT NULL AND updated_at > round_date + INTERVAL 2 DAY + INTERVAL 19 HOUR
