-- Per-run alert rows: each report row and broken per-run rule.
WITH dur AS (
    SELECT campaign_id, dag_run_id,
           (epoch_us(MAX(ended_at)) - epoch_us(MIN(started_at))) / 1e6 / 3600.0 AS run_hours
    FROM stage_runs GROUP BY campaign_id, dag_run_id
),
dm AS (
    SELECT campaign_id, dag_run_id,
           CAST(COUNT(*) - COUNT(DISTINCT batch_id) AS DOUBLE) / NULLIF(COUNT(DISTINCT batch_id), 0) AS retry_ratio
    FROM (SELECT DISTINCT * FROM attempt_log) c
    GROUP BY campaign_id, dag_run_id
),
m AS (
    SELECT r.campaign_id, r.run_date, r.dag_run_id,
           CASE WHEN r.status = 'success' THEN r.audience_count / NULLIF((
               SELECT AVG(h.audience_count) FROM run_report h
               WHERE h.status = 'success' AND h.campaign_id = r.campaign_id
                 AND h.run_date BETWEEN CAST(r.run_date - INTERVAL 14 DAY AS DATE)
                                    AND CAST(r.run_date - INTERVAL 1 DAY AS DATE)), 0) END AS audience_ratio,
           CASE WHEN r.status = 'success' THEN CAST(r.total_sent AS DOUBLE) / NULLIF(r.audience_count, 0) END AS completion_rate,
           d.run_hours, x.retry_ratio,
           CASE WHEN r.status = 'failed' THEN 1.0 ELSE 0.0 END AS run_failed
    FROM run_report r
    LEFT JOIN dur d ON d.campaign_id = r.campaign_id AND d.dag_run_id = r.dag_run_id
    LEFT JOIN dm x ON x.campaign_id = r.campaign_id AND x.dag_run_id = r.dag_run_id
),
long AS (
    SELECT campaign_id, run_date, dag_run_id, 'audience_ratio' AS metric, audience_ratio AS metric_value FROM m
    UNION ALL SELECT campaign_id, run_date, dag_run_id, 'completion_rate', completion_rate FROM m
    UNION ALL SELECT campaign_id, run_date, dag_run_id, 'run_hours', run_hours FROM m
    UNION ALL SELECT campaign_id, run_date, dag_run_id, 'retry_ratio', retry_ratio FROM m
    UNION ALL SELECT campaign_id, run_date, dag_run_id, 'run_failed', run_failed FROM m
)
SELECT l.campaign_id, l.run_date, l.dag_run_id, ru.rule_id, l.metric_value, ru.threshold, ru.severity
FROM long l
JOIN alert_rules ru ON ru.metric = l.metric AND ru.window_minutes IS NULL
WHERE l.metric_value IS NOT NULL
  AND CASE ru.comparison
          WHEN '>' THEN l.metric_value > ru.threshold
          WHEN '>=' THEN l.metric_value >= ru.threshold
          WHEN '<' THEN l.metric_value < ru.threshold
          WHEN '<=' THEN l.metric_value <= ru.threshold
          ELSE FALSE END
