-- Ledger against provider deliveries per (campaign, run date, renter).
WITH l AS (SELECT DISTINCT campaign_id, run_date, renter_id FROM sent_ledger),
d AS (
    SELECT campaign_id, run_date, renter_id, COUNT(DISTINCT message_id) AS messages
    FROM provider_deliveries GROUP BY 1, 2, 3
),
j AS (
    SELECT COALESCE(l.campaign_id, d.campaign_id) AS campaign_id,
           COALESCE(l.run_date, d.run_date) AS run_date,
           COALESCE(l.renter_id, d.renter_id) AS renter_id,
           l.renter_id IS NOT NULL AS in_ledger,
           COALESCE(d.messages, 0) AS messages
    FROM l FULL JOIN d
      ON l.campaign_id = d.campaign_id AND l.run_date = d.run_date AND l.renter_id = d.renter_id
)
SELECT *, CASE WHEN messages >= 2 THEN 'duplicate'
               WHEN in_ledger AND messages = 1 THEN 'matched'
               WHEN in_ledger THEN 'missing'
               ELSE 'unrecorded' END AS state
FROM j
