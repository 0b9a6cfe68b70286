-- Each successful run's audience over its campaign's mean of the 14 preceding days.
SELECT r.campaign_id, r.run_date, r.dag_run_id, r.audience_count, b.baseline,
       r.audience_count / NULLIF(b.baseline, 0) AS ratio
FROM run_report r,
LATERAL (
    SELECT AVG(h.audience_count) AS baseline FROM run_report h
    WHERE h.status = 'success' AND h.campaign_id = r.campaign_id
      AND h.run_date BETWEEN CAST(r.run_date - INTERVAL 14 DAY AS DATE) AND CAST(r.run_date - INTERVAL 1 DAY AS DATE)
) b
WHERE r.status = 'success'
