WITH {priced_usage}
SELECT task_id, user_id, workflow_id, job_id, resource_id, zone,
       CASE WHEN NOT priced THEN 'no_rate'
            WHEN resource_id = 302 AND uptime_seconds = 0 THEN 'zero_uptime'
            WHEN resource_id IN (201, 301, 302) AND volume_gb IS NULL THEN 'missing_volume'
            ELSE 'unknown_resource' END AS reason
FROM priced_usage WHERE billable IS NULL
