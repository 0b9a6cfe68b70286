-- Response class of every distinct provider call.
SELECT campaign_id, dag_run_id, batch_id, attempt, status_code, cls AS response_class,
       cls IN ('rate_limited', 'transient_error', 'exception') AS retryable
FROM (SELECT *, CASE WHEN status_code IS NULL THEN 'exception' WHEN status_code BETWEEN 200 AND 299 THEN 'success' WHEN status_code = 429 THEN 'rate_limited' WHEN status_code BETWEEN 500 AND 599 THEN 'transient_error' ELSE 'permanent_failure' END AS cls FROM (SELECT DISTINCT * FROM attempt_log) d) c
