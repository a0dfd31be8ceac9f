WITH whole AS (
  SELECT task_id, user_id, workflow_id, job_id, registry_timestamp, resource_id, zone,
         uptime_seconds, volume_gb, count(*) AS n
  FROM cloud_usage GROUP BY ALL
)
SELECT task_id, user_id, workflow_id, job_id, sum(n) AS n_rows, count(*) AS n_distinct,
       CASE WHEN count(*) = 1 THEN 'replay' ELSE 'conflict' END AS kind
FROM whole GROUP BY task_id, user_id, workflow_id, job_id
HAVING sum(n) > 1
