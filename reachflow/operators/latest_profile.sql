-- Latest login per renter among rows that pass every eligibility rule.
SELECT renter_id, email, phone, last_login, subscription_status, sms_consent,
       email_consent, dnd_until, created_at
FROM (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY renter_id
        ORDER BY last_login DESC NULLS LAST, phone ASC NULLS LAST, email ASC NULLS LAST,
                 subscription_status ASC NULLS LAST, dnd_until ASC NULLS LAST,
                 created_at ASC NULLS LAST, sms_consent DESC NULLS LAST,
                 email_consent DESC NULLS LAST
    ) AS rn
    FROM renter_profiles
    WHERE renter_id IS NOT NULL
      AND subscription_status = 'churned'
      AND sms_consent
      AND phone IS NOT NULL AND regexp_matches(phone, '[^\s\p{Z}\x{85}\x{0B}]')
      AND last_login < TIMESTAMPTZ '2026-09-28 00:00:00+00'
      AND (dnd_until IS NULL OR dnd_until < TIMESTAMPTZ '2026-10-28 00:00:00+00')
) ranked
WHERE rn = 1
