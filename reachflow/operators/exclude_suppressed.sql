-- Profile rows of renters without any suppression row.
SELECT * FROM renter_profiles p
WHERE NOT EXISTS (SELECT 1 FROM suppression_list s WHERE s.renter_id = p.renter_id)
