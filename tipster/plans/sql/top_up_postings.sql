WITH fresh AS (
  SELECT DISTINCT user_id,
         'topup-' || strftime(paid_at, '%Y-%m-%d %H:%M:%S')
           || CASE WHEN microsecond(paid_at) % 1000000 = 0 THEN ''
                   ELSE '.' || rtrim(strftime(paid_at, '%f'), '0') END AS workflow_id,
         'top-up' AS workflow_type, currency, external_transaction_id,
         paid_at AS transaction_timestamp, true AS transaction_side, 'top-up' AS transaction_type, amount
  FROM payments p
  WHERE NOT EXISTS (SELECT 1 FROM ledger l WHERE l.transaction_type = 'top-up'
                     AND l.external_transaction_id = p.external_transaction_id)
),
open_keys AS (
  SELECT * FROM fresh f
  WHERE NOT EXISTS (SELECT 1 FROM ledger l WHERE l.user_id = f.user_id AND l.workflow_id = f.workflow_id)
)
SELECT * FROM open_keys QUALIFY count(*) OVER (PARTITION BY user_id, workflow_id) = 1
