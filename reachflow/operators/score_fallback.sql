-- Score decision per campaign for 2026-10-28.
WITH f AS (
    SELECT c.campaign_id, COUNT(s.model_version) >= 1 AS fresh
    FROM campaign_config c
    LEFT JOIN renter_send_scores s
      ON s.model_version = c.model_version AND s.scored_at >= TIMESTAMPTZ '2026-10-28 00:00:00+00' AND s.scored_at < TIMESTAMPTZ '2026-10-29 00:00:00+00'
    WHERE c.model_version IS NOT NULL
    GROUP BY c.campaign_id
),
d AS (
    SELECT c.campaign_id, f.fresh,
           CASE WHEN c.model_version IS NULL THEN 'send_unfiltered'
                WHEN f.fresh THEN 'filter'
                ELSE COALESCE(c.on_missing, 'skip') END AS decision
    FROM campaign_config c LEFT JOIN f USING (campaign_id)
)
SELECT campaign_id, fresh, decision, decision = 'filter' AS ml_filtered FROM d
