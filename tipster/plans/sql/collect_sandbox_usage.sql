WITH done AS (
  SELECT * FROM warehouse_jobs
  WHERE state = 'DONE'
    AND user_email NOT IN ('ops-admin@platform.example.net', 'scheduler@svc.platform.example.net')
)
SELECT job_id, user_email, location, CAST(301 AS SMALLINT) AS resource_id,
       created AS start_timestamp, ended AS end_timestamp,
       CASE WHEN job_type = 'copy' OR bytes_billed IS NULL THEN 0 ELSE bytes_billed END AS total_bytes,
       CAST(created AS DATE) AS day
FROM done
UNION ALL
SELECT job_id, user_email, destination.location, CAST(302 AS SMALLINT),
       destination.created, destination.expires, destination.num_bytes, CAST(created AS DATE)
FROM done
WHERE destination IS NOT NULL AND destination.created IS NOT NULL
  AND NOT coalesce(length(destination.table_id) = 44 AND starts_with(destination.table_id, 'anon'), false)
