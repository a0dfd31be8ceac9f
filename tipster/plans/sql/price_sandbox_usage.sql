WITH {priced_sandbox}
SELECT job_id, user_email, resource_id, user_id, currency, start_timestamp, quantity, cost, billable
FROM priced_sandbox
