-- Same-day score rows of each configured campaign's model.
SELECT c.campaign_id, c.model_version, COUNT(s.model_version) AS score_rows, COUNT(s.model_version) >= 1 AS fresh
FROM campaign_config c
LEFT JOIN renter_send_scores s
  ON s.model_version = c.model_version AND s.scored_at >= TIMESTAMPTZ '2026-10-28 00:00:00+00' AND s.scored_at < TIMESTAMPTZ '2026-10-29 00:00:00+00'
WHERE c.model_version IS NOT NULL
GROUP BY c.campaign_id, c.model_version
