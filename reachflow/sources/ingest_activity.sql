-- Usable activity rows (renter id and event time present) with their UTC event date.
SELECT *, CAST(timezone('UTC', event_timestamp) AS DATE) AS event_date
FROM renter_activity
WHERE renter_id IS NOT NULL AND event_timestamp IS NOT NULL
