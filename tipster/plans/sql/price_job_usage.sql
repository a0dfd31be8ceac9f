WITH {priced_usage}
SELECT task_id, user_id, workflow_id, job_id, registry_timestamp, resource_id, zone, currency,
       quantity, cost, billable, priced
FROM priced_usage
