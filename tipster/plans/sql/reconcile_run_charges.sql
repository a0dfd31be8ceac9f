WITH {priced_usage},
charges AS (
  SELECT user_id, workflow_id, currency, registry_timestamp, ceil(sum(billable) * 100) / 100 AS amount
  FROM priced_usage WHERE billable IS NOT NULL GROUP BY ALL
),
expected AS (
  SELECT user_id, workflow_id, currency, CAST(sum(amount) AS DECIMAL(38,2)) AS expected FROM charges GROUP BY ALL
),
charged AS (
  SELECT DISTINCT user_id, workflow_id, currency,
         CAST(CASE WHEN transaction_side THEN -amount ELSE amount END AS DECIMAL(38,2)) AS charged
  FROM ledger WHERE workflow_type = 'user-job'
)
SELECT user_id, workflow_id, currency, expected, charged,
       CAST(coalesce(charged, 0) - coalesce(expected, 0) AS DECIMAL(38,2)) AS difference,
       CASE WHEN charged IS NULL THEN 'unbilled' WHEN expected IS NULL THEN 'unexplained'
            WHEN charged = expected THEN 'match' ELSE 'differs' END AS status
FROM expected FULL JOIN charged USING (user_id, workflow_id, currency)
