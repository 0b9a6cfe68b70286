-- Distinct campaigns, messages and renters reached per channel and Monday week.
SELECT c.channel, CAST(date_trunc('week', d.run_date) AS DATE) AS week_start,
       COUNT(DISTINCT d.campaign_id) AS campaigns, COUNT(DISTINCT d.message_id) AS messages,
       COUNT(DISTINCT d.renter_id) AS renters
FROM provider_deliveries d
LEFT JOIN campaign_config c ON c.campaign_id = d.campaign_id
GROUP BY 1, 2
