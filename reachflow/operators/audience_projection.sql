-- Profile rows with a login, and calendar days from its UTC date to 2026-10-28.
SELECT renter_id, email, phone, last_login,
       CAST(DATE '2026-10-28' - CAST(timezone('UTC', last_login) AS DATE) AS BIGINT) AS days_since_login
FROM renter_profiles
WHERE last_login IS NOT NULL
