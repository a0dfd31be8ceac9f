WITH latest AS (
  SELECT * FROM task_runs
  QUALIFY row_number() OVER (PARTITION BY workflow_id, task_id ORDER BY try_number DESC) = 1
),
creates AS (
  SELECT workflow_id, substr(task_id, 8) AS name, end_ts, zone, machine_type, disk_type, disk_size, user_id
  FROM latest WHERE starts_with(task_id, 'create-') AND length(task_id) > 7
),
deletes AS (
  SELECT workflow_id, substr(task_id, 8) AS name, end_ts
  FROM latest WHERE starts_with(task_id, 'delete-') AND length(task_id) > 7
),
paired AS (
  SELECT c.*, d.end_ts AS delete_end,
         CASE c.machine_type WHEN 'micro-2' THEN 1 WHEN 'std-1' THEN 2 WHEN 'std-4' THEN 3
                             WHEN 'std-2' THEN 4 END AS vm_id
  FROM creates c LEFT JOIN deletes d USING (workflow_id, name)
),
uptime AS (
  SELECT workflow_id, name AS task_id, user_id, '#' AS job_id,
         CAST(CASE WHEN ends_with(name, '-vm') THEN coalesce(vm_id, 1)
                   WHEN disk_type = 'ssd-disk' AND disk_size = 10 THEN 101 END AS SMALLINT) AS resource_id,
         CASE WHEN ends_with(name, '-vm') AND vm_id IS NULL THEN 'no zone' ELSE zone END AS zone,
         CAST(CASE WHEN ends_with(name, '-vm') AND vm_id IS NULL THEN 0
                   ELSE ceil(epoch_us(coalesce(delete_end, TIMESTAMP '2024-01-07 00:00:00')
                                      - coalesce(end_ts, TIMESTAMP '2024-01-07 00:00:00')) / 1000000.0) END
              AS INTEGER) AS uptime_seconds,
         CAST(NULL AS DECIMAL(20,9)) AS volume_gb
  FROM paired
),
sync AS (
  SELECT *, trim(string_split(transfer_log, '/')[-1]) AS tail FROM latest
  WHERE task_id IN ('sync-repo', 'sync-code', 'sync-logs', 'sync-output') OR ends_with(task_id, '-gcs-disk')
),
parsed AS (SELECT *, string_split(substr(tail, 1, length(tail) - 1), ' ') AS parts FROM sync),
transfer AS (
  SELECT workflow_id, task_id, user_id, '#' AS job_id, CAST(201 AS SMALLINT) AS resource_id, 'all' AS zone,
         CAST(coalesce(round_even(duration, 0), 0) AS INTEGER) AS uptime_seconds,
         CAST(coalesce(CASE WHEN len(parts) = 2 THEN
                CASE parts[2] WHEN 'GiB' THEN try_cast(parts[1] AS DECIMAL(30,9))
                              WHEN 'MiB' THEN try_cast(parts[1] AS DECIMAL(30,9)) * CAST(0.001 AS DECIMAL(4,3))
                              WHEN 'KiB' THEN try_cast(parts[1] AS DECIMAL(30,9)) * CAST(0.000001 AS DECIMAL(7,6))
                              WHEN 'B' THEN try_cast(parts[1] AS DECIMAL(30,9)) * CAST(0.000000001 AS DECIMAL(10,9))
                END END, 0) AS DECIMAL(20,9)) AS volume_gb
  FROM parsed
),
ids AS (
  SELECT DISTINCT workflow_id, task_id, user_id, unnest(job_ids) AS job_id FROM latest WHERE job_ids IS NOT NULL
),
jobs AS (
  SELECT i.workflow_id, i.task_id, i.user_id, i.job_id, CAST(301 AS SMALLINT) AS resource_id,
         j.location AS zone,
         CAST(ceil(epoch_us(j.ended - j.created) / 1000000.0) AS INTEGER) AS uptime_seconds,
         CAST(CAST(CASE WHEN starts_with(i.task_id, 'bq-execution') THEN j.bytes_billed ELSE j.table_bytes END
                   AS DECIMAL(38,0)) * CAST(0.000000001 AS DECIMAL(10,9)) AS DECIMAL(20,9)) AS volume_gb
  FROM ids i JOIN warehouse_jobs j USING (job_id)
),
all_rows AS (SELECT * FROM uptime UNION ALL SELECT * FROM transfer UNION ALL SELECT * FROM jobs)
SELECT task_id, user_id, workflow_id, job_id, TIMESTAMP '2024-01-07 00:00:00' AS registry_timestamp,
       resource_id, zone, uptime_seconds, volume_gb
FROM all_rows
QUALIFY row_number() OVER (PARTITION BY task_id, user_id, workflow_id, job_id ORDER BY resource_id) = 1
