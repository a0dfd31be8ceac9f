SELECT 'user_registry' AS table_name, count(*) AS source_rows, count(*) AS copied_rows FROM user_registry
UNION ALL
SELECT 'objects' AS table_name, count(*) AS source_rows, count(*) AS copied_rows FROM objects
UNION ALL
SELECT 'submission_lines' AS table_name, count(*) AS source_rows, count(*) AS copied_rows FROM submission_lines
UNION ALL
SELECT 'targets' AS table_name, count(*) AS source_rows, count(*) AS copied_rows FROM targets
UNION ALL
SELECT 'panel' AS table_name, count(*) AS source_rows, count(*) AS copied_rows FROM panel
UNION ALL
SELECT 'perimeter' AS table_name, count(*) AS source_rows, count(*) AS copied_rows FROM perimeter
UNION ALL
SELECT 'ticker_map' AS table_name, count(*) AS source_rows, count(*) AS copied_rows FROM ticker_map
UNION ALL
SELECT 'rate_card' AS table_name, count(*) AS source_rows, count(*) AS copied_rows FROM rate_card
UNION ALL
SELECT 'task_runs' AS table_name, count(*) AS source_rows, count(*) AS copied_rows FROM task_runs
UNION ALL
SELECT 'warehouse_jobs' AS table_name, count(*) AS source_rows, count(*) AS copied_rows FROM warehouse_jobs
UNION ALL
SELECT 'cloud_usage' AS table_name, count(*) AS source_rows, count(*) AS copied_rows FROM cloud_usage
UNION ALL
SELECT 'ledger' AS table_name, count(*) AS source_rows, count(*) AS copied_rows FROM ledger
