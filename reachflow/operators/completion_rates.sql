-- Sent over audience and sent over attempted, per successful run.
SELECT campaign_id, run_date, dag_run_id,
       CAST(total_sent AS DOUBLE) / NULLIF(audience_count, 0) AS sent_share,
       CAST(total_sent AS DOUBLE) / NULLIF(total_sent + total_failed, 0) AS delivery_share
FROM run_report WHERE status = 'success'
