WITH sums AS (
  SELECT user_id,
         sum(CASE WHEN transaction_type IN ('top-up', 'cloud-cost')
                  THEN CASE WHEN transaction_side THEN amount ELSE -amount END ELSE 0 END) AS credits,
         sum(CASE WHEN transaction_type IN ('top-up', 'cloud-cost') THEN 0
                  ELSE CASE WHEN transaction_side THEN amount ELSE -amount END END) AS wallet,
         max(CASE WHEN transaction_type = 'top-up' THEN transaction_timestamp END) AS last_top_up
  FROM ledger GROUP BY ALL
)
SELECT r.user_id, r.user_email, CAST(s.credits AS DECIMAL(38,2)) AS credits,
       CAST(s.wallet AS DECIMAL(38,2)) AS wallet, s.last_top_up
FROM user_registry r JOIN sums s USING (user_id)
WHERE r.deleted_on IS NULL AND s.credits < 0
