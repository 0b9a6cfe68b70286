-- Ledger rows already present for each reported campaign date.
SELECT k.campaign_id, k.run_date, COUNT(l.renter_id) AS ledger_rows, COUNT(l.renter_id) > 0 AS already_sent
FROM (SELECT DISTINCT campaign_id, run_date FROM run_report) k
LEFT JOIN sent_ledger l ON l.campaign_id = k.campaign_id AND l.run_date = k.run_date
GROUP BY k.campaign_id, k.run_date
