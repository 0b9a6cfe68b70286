WITH latest AS (
    SELECT renter_id, model_version, scored_at, predicted_conversion_probability AS score
    FROM renter_send_scores WHERE renter_id IS NOT NULL AND model_version IS NOT NULL AND scored_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY renter_id, model_version, CAST(scored_at AS DATE)
                               ORDER BY scored_at DESC, score DESC NULLS LAST) = 1
), known AS (
    SELECT *, EXISTS (SELECT 1 FROM renter_activity a WHERE a.renter_id = latest.renter_id
                      AND a.event_type = 'application_start' AND a.event_timestamp > scored_at
                      AND a.event_timestamp <= scored_at + INTERVAL 7 DAY) AS converted
    FROM latest WHERE score >= 0 AND score <= 1 AND scored_at + INTERVAL 7 DAY <= TIMESTAMPTZ '2026-11-01 00:00:00+00'
), banded AS (
    SELECT *, CASE WHEN score >= 0.9::DOUBLE THEN 9 WHEN score >= 0.8::DOUBLE THEN 8 WHEN score >= 0.7::DOUBLE THEN 7
                   WHEN score >= 0.6::DOUBLE THEN 6 WHEN score >= 0.5::DOUBLE THEN 5 WHEN score >= 0.4::DOUBLE THEN 4
                   WHEN score >= 0.3::DOUBLE THEN 3 WHEN score >= 0.2::DOUBLE THEN 2 WHEN score >= 0.1::DOUBLE THEN 1
                   ELSE 0 END AS band
    FROM known
)
SELECT model_version, band, count(*) AS scores, avg(score) AS mean_score, count(*) FILTER (converted) AS converted,
       count(*) FILTER (converted) / count(*) AS converted_share,
       avg(score) - count(*) FILTER (converted) / count(*) AS gap
FROM banded GROUP BY model_version, band
