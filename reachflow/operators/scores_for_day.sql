-- Model v1 scores made on 2026-10-28 (UTC).
SELECT * FROM renter_send_scores
WHERE model_version = 'v1' AND scored_at >= TIMESTAMPTZ '2026-10-28 00:00:00+00' AND scored_at < TIMESTAMPTZ '2026-10-29 00:00:00+00'
