-- UTC cutoffs of every reported run date.
SELECT run_date,
       timezone('UTC', CAST(run_date - INTERVAL 90 DAY AS TIMESTAMP)) AS activity_from,
       timezone('UTC', CAST(run_date AS TIMESTAMP)) AS activity_until,
       timezone('UTC', CAST(run_date - INTERVAL 30 DAY AS TIMESTAMP)) AS login_before,
       timezone('UTC', CAST(run_date AS TIMESTAMP)) AS scores_from,
       timezone('UTC', CAST(run_date + INTERVAL 1 DAY AS TIMESTAMP)) AS scores_until,
       CAST(run_date - INTERVAL 14 DAY AS DATE) AS history_from
FROM (SELECT DISTINCT run_date FROM run_report WHERE run_date IS NOT NULL) d
