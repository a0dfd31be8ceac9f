WITH {priced_usage}
SELECT user_id, CAST(date_trunc('month', registry_timestamp) AS DATE) AS month,
       CASE WHEN resource_id BETWEEN 1 AND 100 THEN 'vm' WHEN resource_id BETWEEN 101 AND 200 THEN 'disk'
            WHEN resource_id = 201 THEN 'transfer' WHEN resource_id IN (301, 302) THEN 'warehouse' END AS family,
       count(DISTINCT workflow_id) AS n_runs,
       CAST(sum(cost) AS DECIMAL(38,9)) AS cost, CAST(sum(billable) AS DECIMAL(38,9)) AS billable
FROM priced_usage WHERE billable IS NOT NULL
GROUP BY ALL
