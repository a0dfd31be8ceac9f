SELECT obs_date,
       CAST(obs_date - INTERVAL 5 DAY AS DATE) AS interval_start,
       CAST(obs_date - INTERVAL 4 DAY AS TIMESTAMP) AS upload_opens,
       CAST(obs_date + INTERVAL 2 DAY AS TIMESTAMP) + INTERVAL 12 HOUR AS upload_closes,
       CAST(obs_date + INTERVAL 2 DAY AS TIMESTAMP) + INTERVAL 18 HOUR AS ensemble_run_at,
       CAST(obs_date + INTERVAL 2 DAY AS TIMESTAMP) + INTERVAL 19 HOUR AS prize_run_at,
       CAST(obs_date - INTERVAL 7 DAY AS DATE) AS prize_ref_date
FROM (SELECT DISTINCT obs_date FROM perimeter WHERE obs_date IS NOT NULL)
