SELECT * EXCLUDE (url) RENAME (dob AS date_of_birth) FROM raw_drivers
