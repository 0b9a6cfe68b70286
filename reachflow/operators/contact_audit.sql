WITH messages AS (
    SELECT DISTINCT ON (message_id) message_id, campaign_id, run_date, renter_id, accepted_at FROM provider_deliveries
)
SELECT message_id, campaign_id, run_date, renter_id, 'suppressed' AS breach FROM messages m
WHERE EXISTS (SELECT 1 FROM suppression_list s WHERE s.renter_id = m.renter_id
              AND (s.suppressed_at IS NULL OR s.suppressed_at <= m.accepted_at))
UNION ALL
SELECT message_id, m.campaign_id, run_date, m.renter_id, 'no_consent' FROM messages m
LEFT JOIN campaign_config c ON c.campaign_id = m.campaign_id
WHERE NOT EXISTS (SELECT 1 FROM renter_profiles p WHERE p.renter_id = m.renter_id
                  AND CASE WHEN c.channel = 'email' THEN p.email_consent ELSE p.sms_consent END)
UNION ALL
SELECT message_id, campaign_id, run_date, renter_id, 'dnd' FROM messages m
WHERE EXISTS (SELECT 1 FROM renter_profiles p WHERE p.renter_id = m.renter_id)
  AND NOT EXISTS (SELECT 1 FROM renter_profiles p WHERE p.renter_id = m.renter_id
                  AND (p.dnd_until IS NULL OR CAST(p.dnd_until AS DATE) < m.run_date))
