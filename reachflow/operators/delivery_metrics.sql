-- Per run: batches, calls, responses by class and retries by cause.
WITH c AS (SELECT *, CASE WHEN status_code IS NULL THEN 'exception' WHEN status_code BETWEEN 200 AND 299 THEN 'success' WHEN status_code = 429 THEN 'rate_limited' WHEN status_code BETWEEN 500 AND 599 THEN 'transient_error' ELSE 'permanent_failure' END AS cls FROM (SELECT DISTINCT * FROM attempt_log) d)
SELECT c.campaign_id, MAX(c.run_date) AS run_date, c.dag_run_id,
       COUNT(DISTINCT c.batch_id) AS batches, COUNT(*) AS attempts,
       COUNT(*) FILTER (WHERE c.cls = 'success') AS success,
       COUNT(*) FILTER (WHERE c.cls = 'rate_limited') AS rate_limited,
       COUNT(*) FILTER (WHERE c.cls = 'transient_error') AS transient_error,
       COUNT(*) FILTER (WHERE c.cls = 'permanent_failure') AS permanent_failure,
       COUNT(*) FILTER (WHERE c.cls = 'exception') AS exceptions,
       COUNT(*) - COUNT(DISTINCT c.batch_id) AS retries,
       COUNT(*) FILTER (WHERE p.cls = 'rate_limited') AS retries_429,
       COUNT(*) FILTER (WHERE p.cls = 'transient_error') AS retries_5xx,
       COUNT(*) FILTER (WHERE p.cls = 'exception') AS retries_exception
FROM c
LEFT JOIN c p
  ON p.campaign_id = c.campaign_id AND p.dag_run_id = c.dag_run_id
 AND p.batch_id = c.batch_id AND p.attempt = c.attempt - 1
GROUP BY c.campaign_id, c.dag_run_id
