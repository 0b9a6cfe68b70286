-- Whether a retry follows each call, and the bounds of its wait in seconds.
WITH c AS (
    SELECT *, CASE WHEN status_code IS NULL THEN 'exception' WHEN status_code BETWEEN 200 AND 299 THEN 'success' WHEN status_code = 429 THEN 'rate_limited' WHEN status_code BETWEEN 500 AND 599 THEN 'transient_error' ELSE 'permanent_failure' END AS cls, TRY_CAST(retry_after AS DOUBLE) AS v
    FROM (SELECT DISTINCT * FROM attempt_log) d
),
r AS (
    SELECT *,
           cls IN ('rate_limited', 'transient_error', 'exception') AND attempt < 4 AS retry,
           status_code = 429 AND v IS NOT NULL AND NOT isnan(v) AND NOT isinf(v) AND v >= 0 AS use_header
    FROM c
)
SELECT campaign_id, dag_run_id, batch_id, attempt, retry,
       CASE WHEN retry THEN CASE WHEN use_header THEN v ELSE pow(2, attempt) END END AS delay_min_s,
       CASE WHEN retry THEN CASE WHEN use_header THEN v + 1 ELSE pow(2, attempt + 1) END END AS delay_max_s
FROM r
