WITH awaited AS (
    SELECT DISTINCT challenge, round_date, user_id FROM workflow_runs WHERE round_date IS NOT NULL
), delivered AS (
    SELECT bucket AS challenge, split_part(path, '/', 2) AS day, split_part(path, '/', 4) AS user_id, min(updated_at) AS came
    FROM objects WHERE regexp_full_match(path, 'inference/[^/]+/predictions/[^/]+/[^/]+') GROUP BY ALL
), players AS (
    SELECT a.*, CAST(a.round_date AS TIMESTAMP) + INTERVAL 67 HOUR AS time_up, CASE WHEN d.came <= time_up THEN d.came END AS came
    FROM awaited a LEFT JOIN delivered d
      ON d.challenge = a.challenge AND d.user_id = a.user_id AND d.day = strftime(a.round_date, '%Y-%m-%d')
), rounds AS (
    SELECT challenge, round_date, count(*) AS n_expected, count(came) AS n_delivered,
           CASE WHEN count(*) = count(came) THEN greatest(max(came), max(time_up) - INTERVAL 1 HOUR) ELSE max(time_up) END AS closed_at,
           coalesce(list(user_id ORDER BY user_id) FILTER (WHERE came IS NULL), []) AS missing
    FROM players GROUP BY challenge, round_date
)
SELECT challenge, round_date, closed_at, n_expected = n_delivered AS complete, n_expected, n_delivered, missing
FROM rounds WHERE closed_at <= (SELECT max(updated_at) FROM objects)
