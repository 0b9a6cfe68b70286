-- Report rows as appended: absent totals and elapsed time zero, absent run id empty.
SELECT campaign_id, run_date, audience_count,
       COALESCE(total_sent, 0) AS total_sent, COALESCE(total_failed, 0) AS total_failed,
       COALESCE(total_skipped, 0) AS total_skipped, COALESCE(elapsed_seconds, 0.0) AS elapsed_seconds,
       COALESCE(dag_run_id, '') AS dag_run_id, status
FROM run_report
