-- Profile rows not under do-not-disturb on 2026-10-28.
SELECT * FROM renter_profiles WHERE dnd_until IS NULL OR dnd_until < TIMESTAMPTZ '2026-10-28 00:00:00+00'
