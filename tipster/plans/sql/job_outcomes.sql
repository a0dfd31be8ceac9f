WITH latest AS (
  SELECT * FROM task_runs
  QUALIFY row_number() OVER (PARTITION BY workflow_id, task_id ORDER BY try_number DESC) = 1
),
retried AS (SELECT DISTINCT workflow_id FROM task_runs WHERE capacity_error)
SELECT workflow_id, any_value(user_id) AS user_id, any_value(dag_id) AS dag_id,
       CASE WHEN count(*) FILTER (WHERE state IN ('failed', 'upstream_failed')) > 0
            THEN 'failed' ELSE 'succeeded' END AS outcome,
       count(*) FILTER (WHERE state IN ('failed', 'upstream_failed')) AS n_failed
FROM latest WHERE workflow_id NOT IN (SELECT workflow_id FROM retried)
GROUP BY workflow_id
