WITH mark AS (
  SELECT coalesce(max(transaction_timestamp), TIMESTAMP '2000-01-01 00:00:00') AS mark
  FROM ledger
  WHERE workflow_type IS NOT NULL AND workflow_type NOT IN ('bq-sandbox', 'top-up', 'prize')
)
SELECT u.*, m.mark FROM cloud_usage u, mark m WHERE u.registry_timestamp > m.mark
