-- Successful runs whose skipped share exceeds twice the mean of the campaign's 14 preceding days.
WITH runs AS (
    SELECT *, total_skipped / NULLIF(audience_count, 0) AS skipped_share FROM run_report WHERE status = 'success'
)
SELECT r.campaign_id, r.run_date, r.dag_run_id, r.total_skipped, r.skipped_share, b.baseline,
       COALESCE(r.skipped_share > 2 * b.baseline * (1 + 1e-9), FALSE) AS spike,
       (SELECT COUNT(*) FROM runs s WHERE s.campaign_id = r.campaign_id AND s.run_date = r.run_date) > 1 AS rerun
FROM runs r,
LATERAL (
    SELECT AVG(h.skipped_share) AS baseline FROM runs h
    WHERE h.campaign_id = r.campaign_id
      AND h.run_date BETWEEN CAST(r.run_date - INTERVAL 14 DAY AS DATE) AND CAST(r.run_date - INTERVAL 1 DAY AS DATE)
) b
