-- Score decision, audience size and size gate of every configured campaign for 2026-10-28.
WITH latest AS (
    SELECT renter_id, model_version, predicted_conversion_probability, scored_at
    FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY renter_id, model_version
            ORDER BY scored_at DESC, predicted_conversion_probability DESC NULLS LAST
        ) AS rn
        FROM renter_send_scores
        WHERE scored_at >= TIMESTAMPTZ '2026-10-28 00:00:00+00' AND scored_at < TIMESTAMPTZ '2026-10-29 00:00:00+00'
          AND renter_id IS NOT NULL AND model_version IS NOT NULL
    ) r WHERE rn = 1
),
audience AS (
SELECT * FROM (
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
eligible AS (
    SELECT *
    FROM renter_profiles
    WHERE renter_id IS NOT NULL
      AND subscription_status = 'churned'
      AND sms_consent
      AND phone IS NOT NULL
      AND regexp_matches(phone, '[^\s\p{Z}\x{85}\x{0B}]')
      AND last_login < TIMESTAMPTZ '2026-09-28 00:00:00+00'
      AND (dnd_until IS NULL OR dnd_until < TIMESTAMPTZ '2026-10-28 00:00:00+00')
),
latest AS (
    SELECT *
    FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY renter_id
            ORDER BY last_login DESC, phone ASC NULLS LAST, email ASC NULLS LAST
        ) AS rn
        FROM eligible
    ) ranked
    WHERE rn = 1
)
SELECT l.renter_id, l.email, l.phone, l.last_login, c.search_count,
       CAST(DATE '2026-10-28' - CAST(timezone('UTC', l.last_login) AS DATE) AS BIGINT) AS days_since_login
FROM latest l
JOIN counts c USING (renter_id)
WHERE NOT EXISTS (SELECT 1 FROM suppression_list s WHERE s.renter_id = l.renter_id)

) a
),
fresh AS (
    SELECT c.campaign_id, COUNT(s.model_version) >= 1 AS fresh
    FROM campaign_config c
    LEFT JOIN renter_send_scores s
      ON s.model_version = c.model_version AND s.scored_at >= TIMESTAMPTZ '2026-10-28 00:00:00+00' AND s.scored_at < TIMESTAMPTZ '2026-10-29 00:00:00+00'
    WHERE c.model_version IS NOT NULL
    GROUP BY c.campaign_id
),
decided AS (
    SELECT c.campaign_id, c.model_version, c.score_threshold,
           CASE WHEN c.model_version IS NULL THEN 'send_unfiltered'
                WHEN f.fresh THEN 'filter'
                ELSE COALESCE(c.on_missing, 'skip') END AS decision
    FROM campaign_config c LEFT JOIN fresh f USING (campaign_id)
),
sized AS (
    SELECT d.campaign_id, d.decision,
           CASE WHEN d.decision = 'filter' THEN (
                    SELECT COUNT(*) FROM audience a JOIN latest s ON s.renter_id = a.renter_id
                    WHERE s.model_version = d.model_version
                      AND s.predicted_conversion_probability >= d.score_threshold)
                WHEN d.decision = 'send_unfiltered' THEN (SELECT COUNT(*) FROM audience)
           END AS audience_count,
           COALESCE((SELECT AVG(r.audience_count) FROM run_report r
                     WHERE r.campaign_id = d.campaign_id AND r.status = 'success'
                       AND r.run_date >= DATE '2026-10-14'), 0.0) AS hist_avg
    FROM decided d
)
SELECT campaign_id, decision AS score_decision, audience_count, hist_avg,
       CASE WHEN decision IN ('skip', 'fail') THEN decision
            WHEN audience_count = 0 THEN 'skip'
            WHEN hist_avg > 0 AND audience_count > 2 * hist_avg THEN 'fail'
            ELSE 'pass' END AS gate
FROM sized
