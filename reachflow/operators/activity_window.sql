-- Search events in [2026-07-30 00:00, 2026-10-28 00:00) UTC, all columns.
SELECT *
FROM renter_activity
WHERE event_type = 'search'
  AND event_timestamp >= TIMESTAMPTZ '2026-07-30 00:00:00+00'
  AND event_timestamp < TIMESTAMPTZ '2026-10-28 00:00:00+00'
