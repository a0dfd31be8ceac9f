WITH sums AS (
  SELECT user_id,
         sum(CASE WHEN transaction_type IN ('top-up', 'cloud-cost')
                  THEN CASE WHEN transaction_side THEN amount ELSE -amount END ELSE 0 END) AS credits,
         sum(CASE WHEN transaction_type IN ('top-up', 'cloud-cost') THEN 0
                  ELSE CASE WHEN transaction_side THEN amount ELSE -amount END END) AS wallet
  FROM ledger GROUP BY ALL
)
SELECT r.user_id, CAST(coalesce(s.credits, 0) AS DECIMAL(38,2)) AS credits,
       CAST(coalesce(s.wallet, 0) AS DECIMAL(38,2)) AS wallet
FROM user_registry r LEFT JOIN sums s USING (user_id)
