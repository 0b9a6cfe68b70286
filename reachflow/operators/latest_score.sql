-- Latest same-day score per renter and model, ties to the higher probability.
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
)
SELECT * FROM latest
