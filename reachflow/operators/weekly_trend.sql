-- Week-over-week totals of each campaign's successful runs, weeks starting Monday.
WITH w AS (
    SELECT campaign_id, CAST(date_trunc('week', run_date) AS DATE) AS week_start, COUNT(*) AS runs,
           CAST(COALESCE(SUM(audience_count), 0) AS BIGINT) AS audience_total,
           CAST(COALESCE(SUM(total_sent), 0) AS BIGINT) AS sent_total,
           CAST(COALESCE(SUM(total_failed), 0) AS BIGINT) AS failed_total
    FROM run_report WHERE status = 'success'
    GROUP BY 1, 2
)
SELECT w.*, p.sent_total AS prev_sent_total, w.sent_total - p.sent_total AS sent_change
FROM w LEFT JOIN w p ON p.campaign_id = w.campaign_id AND p.week_start = CAST(w.week_start - INTERVAL 7 DAY AS DATE)
