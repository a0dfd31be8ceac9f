WITH {priced_usage},
jobs AS (
  SELECT user_id, workflow_id, currency, registry_timestamp AS transaction_timestamp,
         CAST(ceil(sum(billable) * 100) / 100 AS DECIMAL(18,2)) AS amount
  FROM priced_usage WHERE billable IS NOT NULL
  GROUP BY user_id, workflow_id, currency, registry_timestamp
),
fresh AS (
  SELECT j.* FROM jobs j
  WHERE NOT EXISTS (SELECT 1 FROM ledger l WHERE l.user_id = j.user_id AND l.workflow_id = j.workflow_id)
),
counted AS (SELECT *, count(*) OVER (PARTITION BY user_id, workflow_id) AS n FROM fresh)
SELECT user_id, workflow_id, 'user-job' AS workflow_type, currency, CAST(NULL AS VARCHAR) AS external_transaction_id,
       transaction_timestamp, false AS transaction_side, 'cloud-cost' AS transaction_type, amount
FROM counted WHERE n = 1
