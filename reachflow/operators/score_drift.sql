-- Mean latest score per model and UTC day, and its change from the previous scored day.
WITH s AS (
    SELECT *, CAST(timezone('UTC', scored_at) AS DATE) AS score_date FROM renter_send_scores
    WHERE renter_id IS NOT NULL AND model_version IS NOT NULL AND scored_at IS NOT NULL
),
latest AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY renter_id, model_version, score_date
            ORDER BY scored_at DESC, predicted_conversion_probability DESC NULLS LAST
        ) AS rn FROM s
    ) r WHERE rn = 1 AND predicted_conversion_probability IS NOT NULL
),
m AS (
    SELECT model_version, score_date, COUNT(*) AS renters, AVG(predicted_conversion_probability) AS mean_score
    FROM latest GROUP BY 1, 2
)
SELECT model_version, score_date, renters, mean_score,
       LAG(score_date) OVER w AS prev_date, mean_score - LAG(mean_score) OVER w AS mean_change
FROM m WINDOW w AS (PARTITION BY model_version ORDER BY score_date)
