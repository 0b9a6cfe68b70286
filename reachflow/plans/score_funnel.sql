-- Audience before and after scoring with v1, for thresholds 0.1 to 0.9.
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
j AS (SELECT a.renter_id, s.predicted_conversion_probability AS p FROM audience a
      LEFT JOIN latest s ON s.renter_id = a.renter_id AND s.model_version = 'v1'),
t AS (SELECT CAST(unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS DOUBLE) AS threshold)
SELECT t.threshold, (SELECT COUNT(*) FROM j) AS audience_pre, (SELECT COUNT(p) FROM j) AS scored,
       (SELECT COUNT(*) FROM j WHERE p >= t.threshold) AS audience_post,
       CAST((SELECT COUNT(*) FROM j WHERE p >= t.threshold) AS DOUBLE) / NULLIF((SELECT COUNT(*) FROM j), 0) AS kept_ratio
FROM t
