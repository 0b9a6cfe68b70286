-- Profile rows with explicit SMS consent.
SELECT * FROM renter_profiles WHERE sms_consent
