-- raw_registrations
SELECT * FROM raw_registrations
