-- Rows, NULL renter ids and distinct renters of each audience source.
SELECT 'renter_activity' AS source, COUNT(*) AS rows,
       COUNT(*) - COUNT(renter_id) AS null_renter_ids, COUNT(DISTINCT renter_id) AS distinct_renters
FROM renter_activity
UNION ALL
SELECT 'renter_profiles', COUNT(*), COUNT(*) - COUNT(renter_id), COUNT(DISTINCT renter_id)
FROM renter_profiles
UNION ALL
SELECT 'suppression_list', COUNT(*), COUNT(*) - COUNT(renter_id), COUNT(DISTINCT renter_id)
FROM suppression_list
