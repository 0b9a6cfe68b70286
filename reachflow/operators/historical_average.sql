-- Mean audience of a campaign's successful runs dated from d - 14 onward, per (campaign, d).
SELECT k.campaign_id, k.run_date,
       COALESCE(AVG(r.audience_count), 0.0) AS hist_avg, COUNT(r.campaign_id) AS history_rows
FROM (SELECT DISTINCT campaign_id, run_date FROM run_report) k
LEFT JOIN run_report r
  ON r.campaign_id = k.campaign_id AND r.status = 'success'
 AND r.run_date >= CAST(k.run_date - INTERVAL 14 DAY AS DATE)
GROUP BY k.campaign_id, k.run_date
