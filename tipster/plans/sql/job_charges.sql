WITH mark AS (
  SELECT coalesce(max(transaction_timestamp), TIMESTAMP '2000-01-01 00:00:00') AS mark
  FROM ledger WHERE workflow_type IS NOT NULL AND workflow_type NOT IN ('bq-sandbox', 'top-up', 'prize')
),
{priced_usage}
SELECT user_id, workflow_id, currency, registry_timestamp AS transaction_timestamp,
       CAST(sum(cost) AS DECIMAL(38,9)) AS cost, CAST(sum(billable) AS DECIMAL(38,9)) AS billable,
       CAST(ceil(sum(billable) * 100) / 100 AS DECIMAL(18,2)) AS amount
FROM priced_usage
WHERE billable IS NOT NULL AND registry_timestamp > (SELECT mark FROM mark)
GROUP BY ALL
