-- Flagship audience for every run date from 2026-09-01 to 2026-10-31, by brute force.
WITH dates AS (
    SELECT CAST(d AS DATE) AS run_date
    FROM generate_series(DATE '2026-09-01', DATE '2026-10-31', INTERVAL 1 DAY) t(d)
),
counts AS (
    SELECT d.run_date, a.renter_id, COUNT(*) AS search_count
    FROM dates d
    JOIN renter_activity a
      ON a.event_timestamp >= timezone('UTC', CAST(d.run_date - INTERVAL 90 DAY AS TIMESTAMP))
     AND a.event_timestamp < timezone('UTC', CAST(d.run_date AS TIMESTAMP))
    WHERE a.event_type = 'search' AND a.renter_id IS NOT NULL
    GROUP BY d.run_date, a.renter_id
    HAVING COUNT(*) >= 3
),
eligible AS (
    SELECT d.run_date, p.*
    FROM dates d
    JOIN renter_profiles p
      ON p.last_login < timezone('UTC', CAST(d.run_date - INTERVAL 30 DAY AS TIMESTAMP))
     AND (p.dnd_until IS NULL OR p.dnd_until < timezone('UTC', CAST(d.run_date AS TIMESTAMP)))
    WHERE p.renter_id IS NOT NULL AND p.subscription_status = 'churned' AND p.sms_consent
      AND p.phone IS NOT NULL AND regexp_matches(p.phone, '[^\s\p{Z}\x{85}\x{0B}]')
),
latest AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY run_date, renter_id
            ORDER BY last_login DESC, phone ASC NULLS LAST, email ASC NULLS LAST
        ) AS rn
        FROM eligible
    ) r WHERE rn = 1
),
backfill AS (
    SELECT l.run_date, l.renter_id, l.email, l.phone, l.last_login, c.search_count,
           CAST(l.run_date - CAST(timezone('UTC', l.last_login) AS DATE) AS BIGINT) AS days_since_login
    FROM latest l
    JOIN counts c USING (run_date, renter_id)
    WHERE NOT EXISTS (SELECT 1 FROM suppression_list s WHERE s.renter_id = l.renter_id)
)
SELECT * FROM backfill
