-- Final state of every logged batch.
WITH c AS (SELECT *, CASE WHEN status_code IS NULL THEN 'exception' WHEN status_code BETWEEN 200 AND 299 THEN 'success' WHEN status_code = 429 THEN 'rate_limited' WHEN status_code BETWEEN 500 AND 599 THEN 'transient_error' ELSE 'permanent_failure' END AS cls FROM (SELECT DISTINCT * FROM attempt_log) d),
last_call AS (
    SELECT campaign_id, dag_run_id, batch_id, status_code AS final_status_code
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY campaign_id, dag_run_id, batch_id ORDER BY attempt DESC) AS rn FROM c) x
    WHERE rn = 1
),
o AS (
    SELECT c.campaign_id, MAX(c.run_date) AS run_date, c.dag_run_id, c.batch_id,
           CAST(MAX(c.batch_size) AS INTEGER) AS batch_size,
           CAST(COUNT(DISTINCT c.attempt) AS INTEGER) AS attempts,
           CASE WHEN bool_or(c.cls = 'success') THEN 'sent'
                WHEN bool_or(c.cls = 'permanent_failure') THEN 'permanent_failure'
                WHEN COUNT(DISTINCT c.attempt) >= 5 THEN 'retries_exhausted'
                ELSE 'incomplete' END AS outcome
    FROM c GROUP BY c.campaign_id, c.dag_run_id, c.batch_id
),
outcomes AS (
    SELECT o.campaign_id, o.run_date, o.dag_run_id, o.batch_id, o.batch_size, o.attempts,
           CAST(l.final_status_code AS INTEGER) AS final_status_code, o.outcome
    FROM o JOIN last_call l USING (campaign_id, dag_run_id, batch_id)
)
SELECT * FROM outcomes
