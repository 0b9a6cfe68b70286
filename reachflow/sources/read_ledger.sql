-- Distinct renters recorded for the smallest ledger campaign on 2026-10-28.
SELECT DISTINCT renter_id FROM sent_ledger
WHERE campaign_id = (SELECT MIN(campaign_id) FROM sent_ledger)
  AND run_date = DATE '2026-10-28' AND renter_id IS NOT NULL
