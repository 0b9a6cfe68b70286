-- Profile rows whose last login is before 2026-09-28 00:00 UTC.
SELECT * FROM renter_profiles WHERE last_login < TIMESTAMPTZ '2026-09-28 00:00:00+00'
