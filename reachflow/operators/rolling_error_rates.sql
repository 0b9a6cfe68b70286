-- Provider alerts: per campaign, rule and minute-aligned window, error shares over the limit.
WITH calls AS (SELECT DISTINCT * FROM attempt_log),
resp AS (
    SELECT campaign_id, event_ts, status_code FROM calls
    WHERE status_code IS NOT NULL AND event_ts IS NOT NULL
),
rules AS (
    SELECT * FROM alert_rules
    WHERE metric IN ('error_5xx_rate', 'rate_limited_rate') AND window_minutes IS NOT NULL
),
spread AS (
    SELECT r.rule_id, r.metric, r.comparison, r.threshold, r.severity, r.window_minutes,
           c.campaign_id, c.status_code,
           date_trunc('minute', c.event_ts) - to_minutes(CAST(k.k AS BIGINT)) AS window_start
    FROM resp c
    CROSS JOIN rules r
    CROSS JOIN LATERAL (SELECT unnest(range(r.window_minutes)) AS k) k
),
agg AS (
    SELECT campaign_id, rule_id, window_start,
           window_start + to_minutes(CAST(MAX(window_minutes) AS BIGINT)) AS window_end,
           COUNT(*) AS responses,
           COUNT(*) FILTER (WHERE (metric = 'error_5xx_rate' AND status_code BETWEEN 500 AND 599)
                               OR (metric = 'rate_limited_rate' AND status_code = 429)) AS errors,
           MAX(comparison) AS comparison, MAX(threshold) AS threshold, MAX(severity) AS severity
    FROM spread
    GROUP BY campaign_id, rule_id, window_start
)
SELECT campaign_id, rule_id, window_start, window_end, responses, errors,
       CAST(errors AS DOUBLE) / responses AS error_share, severity
FROM agg
WHERE CASE comparison
          WHEN '>' THEN CAST(errors AS DOUBLE) / responses > threshold
          WHEN '>=' THEN CAST(errors AS DOUBLE) / responses >= threshold
          WHEN '<' THEN CAST(errors AS DOUBLE) / responses < threshold
          WHEN '<=' THEN CAST(errors AS DOUBLE) / responses <= threshold
          ELSE FALSE END
