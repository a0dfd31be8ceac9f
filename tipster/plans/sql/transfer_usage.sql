WITH latest AS (
  SELECT * FROM task_runs
  QUALIFY row_number() OVER (PARTITION BY workflow_id, task_id ORDER BY try_number DESC) = 1
),
sync AS (
  SELECT *, trim(string_split(transfer_log, '/')[-1]) AS tail
  FROM latest
  WHERE task_id IN ('sync-repo', 'sync-code', 'sync-logs', 'sync-output') OR ends_with(task_id, '-gcs-disk')
),
parsed AS (
  SELECT *, string_split(substr(tail, 1, length(tail) - 1), ' ') AS parts FROM sync
)
SELECT workflow_id, task_id, user_id, '#' AS job_id, CAST(201 AS SMALLINT) AS resource_id, 'all' AS zone,
       CAST(coalesce(round_even(duration, 0), 0) AS INTEGER) AS uptime_seconds,
       CAST(coalesce(CASE WHEN len(parts) = 2 THEN
              CASE parts[2] WHEN 'GiB' THEN try_cast(parts[1] AS DECIMAL(30,9))
                            WHEN 'MiB' THEN try_cast(parts[1] AS DECIMAL(30,9)) * CAST(0.001 AS DECIMAL(4,3))
                            WHEN 'KiB' THEN try_cast(parts[1] AS DECIMAL(30,9)) * CAST(0.000001 AS DECIMAL(7,6))
                            WHEN 'B' THEN try_cast(parts[1] AS DECIMAL(30,9)) * CAST(0.000000001 AS DECIMAL(10,9))
              END END, 0) AS DECIMAL(20,9)) AS volume_gb
FROM parsed
