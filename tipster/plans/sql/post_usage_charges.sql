WITH job_mark AS (
  SELECT coalesce(max(transaction_timestamp), TIMESTAMP '2000-01-01 00:00:00') AS mark
  FROM ledger WHERE workflow_type IS NOT NULL AND workflow_type NOT IN ('bq-sandbox', 'top-up', 'prize')
),
sandbox_mark AS (
  SELECT coalesce(max(transaction_timestamp), TIMESTAMP '2000-01-01 00:00:00') AS mark
  FROM ledger WHERE workflow_type = 'bq-sandbox'
),
{priced_usage},
{priced_sandbox},
jobs AS (
  SELECT user_id, workflow_id, 'user-job' AS workflow_type, currency,
         registry_timestamp AS transaction_timestamp,
         CAST(ceil(sum(billable) * 100) / 100 AS DECIMAL(18,2)) AS amount
  FROM priced_usage
  WHERE billable IS NOT NULL AND registry_timestamp > (SELECT mark FROM job_mark)
  GROUP BY user_id, workflow_id, currency, registry_timestamp
),
sandbox AS (
  SELECT user_id, 'bq_sandbox-' || strftime(CAST(start_timestamp AS DATE), '%Y-%m-%d') AS workflow_id,
         'bq-sandbox' AS workflow_type, currency, max(start_timestamp) AS transaction_timestamp,
         CAST(ceil(sum(billable) * 100) / 100 AS DECIMAL(18,2)) AS amount
  FROM priced_sandbox
  WHERE start_timestamp > (SELECT mark FROM sandbox_mark) AND user_id IS NOT NULL AND billable IS NOT NULL
  GROUP BY user_id, CAST(start_timestamp AS DATE), currency
),
candidates AS (SELECT * FROM jobs UNION ALL SELECT * FROM sandbox),
fresh AS (
  SELECT c.* FROM candidates c
  WHERE NOT EXISTS (SELECT 1 FROM ledger l WHERE l.user_id = c.user_id AND l.workflow_id = c.workflow_id)
),
counted AS (SELECT *, count(*) OVER (PARTITION BY user_id, workflow_id) AS n FROM fresh)
SELECT user_id, workflow_id, workflow_type, currency, CAST(NULL AS VARCHAR) AS external_transaction_id,
       transaction_timestamp, false AS transaction_side, 'cloud-cost' AS transaction_type, amount
FROM counted WHERE n = 1
