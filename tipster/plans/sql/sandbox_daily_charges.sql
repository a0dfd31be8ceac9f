WITH mark AS (
  SELECT coalesce(max(transaction_timestamp), TIMESTAMP '2000-01-01 00:00:00') AS mark
  FROM ledger WHERE workflow_type = 'bq-sandbox'
),
{priced_sandbox}
SELECT user_id, 'bq_sandbox-' || strftime(CAST(start_timestamp AS DATE), '%Y-%m-%d') AS workflow_id, currency,
       max(start_timestamp) AS transaction_timestamp, CAST(sum(billable) AS DECIMAL(38,9)) AS billable,
       CAST(ceil(sum(billable) * 100) / 100 AS DECIMAL(18,2)) AS amount
FROM priced_sandbox
WHERE start_timestamp > (SELECT mark FROM mark) AND user_id IS NOT NULL AND billable IS NOT NULL
GROUP BY user_id, CAST(start_timestamp AS DATE), currency
