-- Leveled delivery events of every distinct call.
WITH c AS (SELECT *, CASE WHEN status_code IS NULL THEN 'exception' WHEN status_code BETWEEN 200 AND 299 THEN 'success' WHEN status_code = 429 THEN 'rate_limited' WHEN status_code BETWEEN 500 AND 599 THEN 'transient_error' ELSE 'permanent_failure' END AS cls FROM (SELECT DISTINCT * FROM attempt_log) d),
e AS (
    SELECT *, 'batch_attempt' AS event, 'INFO' AS level FROM c WHERE status_code IS NOT NULL
    UNION ALL SELECT *, 'rate_limited', 'WARNING' FROM c WHERE cls = 'rate_limited'
    UNION ALL SELECT *, 'transient_error', 'WARNING' FROM c WHERE cls = 'transient_error'
    UNION ALL SELECT *, 'batch_exception', 'WARNING' FROM c WHERE cls = 'exception'
    UNION ALL SELECT *, 'batch_permanent_failure', 'ERROR' FROM c WHERE cls = 'permanent_failure'
    UNION ALL SELECT *, 'batch_dropped', 'ERROR' FROM c WHERE cls = 'permanent_failure'
    UNION ALL SELECT *, 'batch_retries_exhausted', 'ERROR' FROM c
        WHERE attempt = 4 AND cls IN ('rate_limited', 'transient_error', 'exception')
    UNION ALL SELECT *, 'batch_dropped', 'ERROR' FROM c
        WHERE attempt = 4 AND cls IN ('rate_limited', 'transient_error', 'exception')
)
SELECT campaign_id, run_date, dag_run_id, batch_id, attempt, event, level, event_ts FROM e
