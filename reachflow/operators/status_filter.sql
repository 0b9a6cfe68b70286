-- Profile rows whose status is exactly 'churned'.
SELECT * FROM renter_profiles WHERE subscription_status = 'churned'
