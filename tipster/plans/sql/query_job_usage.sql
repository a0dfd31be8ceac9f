WITH latest AS (
  SELECT * FROM task_runs
  QUALIFY row_number() OVER (PARTITION BY workflow_id, task_id ORDER BY try_number DESC) = 1
),
ids AS (
  SELECT DISTINCT workflow_id, task_id, user_id, unnest(job_ids) AS job_id
  FROM latest WHERE job_ids IS NOT NULL
)
SELECT i.workflow_id, i.task_id, i.user_id, i.job_id, CAST(301 AS SMALLINT) AS resource_id,
       j.location AS zone,
       CAST(ceil(epoch_us(j.ended - j.created) / 1000000.0) AS INTEGER) AS uptime_seconds,
       CAST(CAST(CASE WHEN starts_with(i.task_id, 'bq-execution') THEN j.bytes_billed ELSE j.table_bytes END
                 AS DECIMAL(38,0)) * CAST(0.000000001 AS DECIMAL(10,9)) AS DECIMAL(20,9)) AS volume_gb
FROM ids i JOIN warehouse_jobs j USING (job_id)
