-- Searches per renter in the 90-day window before 2026-10-28, at least three.
SELECT renter_id, COUNT(*) AS search_count
FROM renter_activity
WHERE event_type = 'search'
  AND event_timestamp >= TIMESTAMPTZ '2026-07-30 00:00:00+00'
  AND event_timestamp < TIMESTAMPTZ '2026-10-28 00:00:00+00'
  AND renter_id IS NOT NULL
GROUP BY renter_id
HAVING COUNT(*) >= 3
