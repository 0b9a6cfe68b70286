-- Size gate of every report row against its campaign's historical average.
WITH hist AS (
    SELECT k.campaign_id, k.run_date, COALESCE(AVG(r.audience_count), 0.0) AS hist_avg
    FROM (SELECT DISTINCT campaign_id, run_date FROM run_report) k
    LEFT JOIN run_report r
      ON r.campaign_id = k.campaign_id AND r.status = 'success'
     AND r.run_date >= CAST(k.run_date - INTERVAL 14 DAY AS DATE)
    GROUP BY k.campaign_id, k.run_date
)
SELECT r.campaign_id, r.run_date, r.dag_run_id, r.audience_count, h.hist_avg,
       CASE WHEN r.audience_count = 0 THEN 'skip'
            WHEN h.hist_avg > 0 AND r.audience_count > 2 * h.hist_avg THEN 'fail'
            ELSE 'pass' END AS decision
FROM run_report r JOIN hist h USING (campaign_id, run_date)
