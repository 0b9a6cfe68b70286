-- Calls per status code and 100 ms latency bucket, 2,000 ms and above in bucket 20.
SELECT status_code, bucket, CAST(bucket * 100 AS DOUBLE) AS bucket_from_ms, COUNT(*) AS attempts
FROM (
    SELECT status_code, CAST(LEAST(FLOOR(latency_ms / 100.0), 20) AS INTEGER) AS bucket
    FROM (SELECT DISTINCT * FROM attempt_log) d
    WHERE latency_ms IS NOT NULL
) b
GROUP BY status_code, bucket
