WITH messages AS (
    SELECT message_id, any_value(campaign_id) AS campaign_id, any_value(renter_id) AS renter_id,
           any_value(accepted_at) AS accepted_at
    FROM provider_deliveries GROUP BY message_id
), events AS (
    SELECT row_number() OVER () AS event, renter_id, event_type, event_timestamp
    FROM renter_activity WHERE event_type IN ('application_start', 'application_complete', 'lease_signed')
), credited AS (
    SELECT e.event, any_value(e.event_type) AS event_type, any_value(e.renter_id) AS renter_id,
           first(m.campaign_id ORDER BY m.accepted_at DESC, m.message_id) AS campaign_id
    FROM events e JOIN messages m ON m.renter_id = e.renter_id
        AND m.accepted_at <= e.event_timestamp AND e.event_timestamp < m.accepted_at + INTERVAL 7 DAY
    GROUP BY e.event
), sent AS (
    SELECT campaign_id, count(*) AS messages, count(DISTINCT renter_id) AS renters FROM messages GROUP BY campaign_id
), won AS (
    SELECT campaign_id,
           count(*) FILTER (event_type = 'application_start') AS application_starts,
           count(*) FILTER (event_type = 'application_complete') AS application_completes,
           count(*) FILTER (event_type = 'lease_signed') AS leases,
           count(DISTINCT renter_id) AS converted_renters
    FROM credited GROUP BY campaign_id
)
SELECT campaign_id, messages, renters, coalesce(application_starts, 0) AS application_starts,
       coalesce(application_completes, 0) AS application_completes, coalesce(leases, 0) AS leases,
       coalesce(converted_renters, 0) AS converted_renters
FROM sent LEFT JOIN won USING (campaign_id)
