-- Renters a campaign messaged more than once, over all dates.
SELECT campaign_id, renter_id, COUNT(DISTINCT message_id) AS messages,
       COUNT(DISTINCT run_date) AS run_dates, MIN(run_date) AS first_date, MAX(run_date) AS last_date
FROM provider_deliveries
GROUP BY campaign_id, renter_id
HAVING COUNT(DISTINCT message_id) >= 2
