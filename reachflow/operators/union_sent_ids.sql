-- Distinct (campaign, renter) pairs of the ledger and the deliveries, with their source.
WITH l AS (SELECT DISTINCT campaign_id, renter_id FROM sent_ledger),
d AS (SELECT DISTINCT campaign_id, renter_id FROM provider_deliveries)
SELECT COALESCE(l.campaign_id, d.campaign_id) AS campaign_id,
       COALESCE(l.renter_id, d.renter_id) AS renter_id,
       CASE WHEN l.renter_id IS NOT NULL AND d.renter_id IS NOT NULL THEN 'both'
            WHEN l.renter_id IS NOT NULL THEN 'ledger' ELSE 'deliveries' END AS pair_source
FROM l FULL JOIN d ON l.campaign_id = d.campaign_id AND l.renter_id = d.renter_id
