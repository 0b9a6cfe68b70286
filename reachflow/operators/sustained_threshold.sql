-- Host alerts: windows with at least three readings of a gauge, all beyond the rule's limit.
WITH g AS (
    SELECT DISTINCT * FROM host_gauges WHERE reading IS NOT NULL AND ts IS NOT NULL
),
rules AS (
    SELECT * FROM alert_rules
    WHERE metric IN ('cpu_pct', 'mem_usable_pct', 'disk_pct', 'io_wait_ms') AND window_minutes IS NOT NULL
),
spread AS (
    SELECT g.host, r.rule_id, r.window_minutes, r.severity, g.reading,
           CASE r.comparison
               WHEN '>' THEN g.reading > r.threshold
               WHEN '>=' THEN g.reading >= r.threshold
               WHEN '<' THEN g.reading < r.threshold
               WHEN '<=' THEN g.reading <= r.threshold
               ELSE FALSE END AS breaks,
           date_trunc('minute', g.ts) - to_minutes(CAST(k.k AS BIGINT)) AS window_start
    FROM g
    JOIN rules r ON r.metric = g.metric
    CROSS JOIN LATERAL (SELECT unnest(range(r.window_minutes)) AS k) k
)
SELECT host, rule_id, window_start,
       window_start + to_minutes(CAST(MAX(window_minutes) AS BIGINT)) AS window_end,
       COUNT(*) AS readings, MIN(reading) AS min_reading, MAX(reading) AS max_reading,
       MAX(severity) AS severity
FROM spread
GROUP BY host, rule_id, window_start
HAVING COUNT(*) >= 3 AND bool_and(breaks)
