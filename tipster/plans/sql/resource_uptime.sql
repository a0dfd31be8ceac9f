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
)
SELECT workflow_id, name AS task_id, user_id, '#' AS job_id,
       CAST(CASE WHEN ends_with(name, '-vm') THEN coalesce(vm_id, 1)
                 WHEN disk_type = 'ssd-disk' AND disk_size = 10 THEN 101 END AS SMALLINT) AS resource_id,
       CASE WHEN ends_with(name, '-vm') AND vm_id IS NULL THEN 'no zone' ELSE zone END AS zone,
       CAST(CASE WHEN ends_with(name, '-vm') AND vm_id IS NULL THEN 0
                 ELSE ceil(epoch_us(coalesce(delete_end, TIMESTAMP '2024-01-07 00:00:00')
                                    - coalesce(end_ts, TIMESTAMP '2024-01-07 00:00:00')) / 1000000.0) END
            AS INTEGER) AS uptime_seconds
FROM paired
