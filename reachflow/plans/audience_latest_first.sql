-- Audience for 2026-10-28 choosing each renter's latest profile row before the eligibility rules.
WITH counts AS (
    SELECT renter_id, COUNT(*) AS search_count
    FROM renter_activity
    WHERE event_type = 'search'
      AND event_timestamp >= TIMESTAMPTZ '2026-07-30 00:00:00+00'
      AND event_timestamp < TIMESTAMPTZ '2026-10-28 00:00:00+00'
      AND renter_id IS NOT NULL
    GROUP BY renter_id
    HAVING COUNT(*) >= 3
),
latest_all AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY renter_id
            ORDER BY last_login DESC NULLS LAST, phone ASC NULLS LAST, email ASC NULLS LAST,
                     subscription_status ASC NULLS LAST, dnd_until ASC NULLS LAST,
                     created_at ASC NULLS LAST, sms_consent DESC NULLS LAST,
                     email_consent DESC NULLS LAST
        ) AS rn
        FROM renter_profiles WHERE renter_id IS NOT NULL
    ) r WHERE rn = 1
),
eligible AS (
    SELECT * FROM latest_all
    WHERE subscription_status = 'churned' AND sms_consent
      AND phone IS NOT NULL AND regexp_matches(phone, '[^\s\p{Z}\x{85}\x{0B}]')
      AND last_login < TIMESTAMPTZ '2026-09-28 00:00:00+00'
      AND (dnd_until IS NULL OR dnd_until < TIMESTAMPTZ '2026-10-28 00:00:00+00')
)
SELECT e.renter_id, e.email, e.phone, e.last_login, c.search_count,
       CAST(DATE '2026-10-28' - CAST(timezone('UTC', e.last_login) AS DATE) AS BIGINT) AS days_since_login
FROM eligible e JOIN counts c USING (renter_id)
WHERE NOT EXISTS (SELECT 1 FROM suppression_list s WHERE s.renter_id = e.renter_id)
