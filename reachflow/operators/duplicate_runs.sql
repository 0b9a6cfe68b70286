-- Campaign dates with more than one successful report row.
SELECT campaign_id, run_date, COUNT(*) AS runs, list_sort(list_distinct(list(dag_run_id))) AS run_ids
FROM run_report WHERE status = 'success'
GROUP BY campaign_id, run_date HAVING COUNT(*) > 1
