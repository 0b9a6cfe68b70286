-- Profile rows whose phone holds a character that is not Unicode white space.
SELECT * FROM renter_profiles
WHERE phone IS NOT NULL AND regexp_matches(phone, '[^\s\p{Z}\x{85}\x{0B}]')
