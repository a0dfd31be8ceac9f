WITH per_type AS (
  SELECT user_id, CAST(date_trunc('month', transaction_timestamp) AS DATE) AS month, transaction_type,
         CAST(sum(CASE WHEN transaction_side THEN amount ELSE 0 END) AS DECIMAL(38,2)) AS credits,
         CAST(sum(CASE WHEN NOT transaction_side THEN amount ELSE 0 END) AS DECIMAL(38,2)) AS debits
  FROM ledger GROUP BY ALL
),
per_month AS (
  SELECT user_id, month, sum(credits - debits) AS net FROM per_type GROUP BY ALL
),
closing AS (
  SELECT user_id, month, CAST(sum(net) OVER (PARTITION BY user_id ORDER BY month) AS DECIMAL(38,2)) AS closing
  FROM per_month
)
SELECT p.user_id, p.month, p.transaction_type, p.credits, p.debits,
       CAST(p.credits - p.debits AS DECIMAL(38,2)) AS net, c.closing
FROM per_type p JOIN closing c USING (user_id, month)
