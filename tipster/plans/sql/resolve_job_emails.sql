SELECT e.user_email, r.user_id, r.bucket_id, r.dataset_id
FROM (SELECT DISTINCT user_email FROM warehouse_jobs) e
JOIN user_registry r ON r.user_email = e.user_email AND r.deleted_on IS NULL
