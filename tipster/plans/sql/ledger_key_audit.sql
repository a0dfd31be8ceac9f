WITH g AS (
  SELECT user_id, workflow_id, count(*) AS n_rows,
         bool_or(currency IS NULL OR transaction_timestamp IS NULL OR transaction_side IS NULL
                 OR transaction_type IS NULL OR amount IS NULL) AS missing,
         coalesce(bool_or(amount < 0), false) AS negative
  FROM ledger GROUP BY ALL
)
SELECT user_id, workflow_id, n_rows,
       list_filter([CASE WHEN n_rows > 1 THEN 'duplicate_key' END,
                    CASE WHEN missing THEN 'missing_field' END,
                    CASE WHEN negative THEN 'negative_amount' END], lambda x: x IS NOT NULL) AS problems
FROM g WHERE n_rows > 1 OR missing OR negative
