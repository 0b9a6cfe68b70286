WITH searching AS (
    SELECT renter_id FROM renter_activity
    WHERE event_type = 'search' AND event_timestamp >= TIMESTAMPTZ '2026-07-30 00:00:00+00'
      AND event_timestamp < TIMESTAMPTZ '2026-10-28 00:00:00+00'
    GROUP BY renter_id HAVING count(*) >= 3
), known AS (
    SELECT p.*, s.renter_id IS NOT NULL AS searching, x.renter_id IS NOT NULL AS listed
    FROM renter_profiles p LEFT JOIN searching s USING (renter_id)
    LEFT JOIN (SELECT DISTINCT renter_id FROM suppression_list) x USING (renter_id)
), rules AS (
    SELECT renter_id,
           coalesce(subscription_status = 'churned', FALSE) AS r1,
           r1 AND coalesce(sms_consent, FALSE) AS r2,
           r2 AND phone IS NOT NULL AND regexp_matches(phone, '[^\s\p{Z}\x{85}\x{0B}]') AS r3,
           r3 AND coalesce(last_login < TIMESTAMPTZ '2026-09-28 00:00:00+00', FALSE) AS r4,
           r4 AND (dnd_until IS NULL OR dnd_until < TIMESTAMPTZ '2026-10-28 00:00:00+00') AS r5,
           r5 AND searching AS r6,
           r6 AND NOT listed AS r7
    FROM known WHERE renter_id IS NOT NULL
)
SELECT renter_id,
       CASE WHEN NOT bool_or(r1) THEN 'status' WHEN NOT bool_or(r2) THEN 'consent' WHEN NOT bool_or(r3) THEN 'phone'
            WHEN NOT bool_or(r4) THEN 'login' WHEN NOT bool_or(r5) THEN 'dnd' WHEN NOT bool_or(r6) THEN 'searches'
            WHEN NOT bool_or(r7) THEN 'suppressed' END AS stopped_at
FROM rules GROUP BY renter_id
