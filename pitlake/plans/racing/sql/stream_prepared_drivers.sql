-- uses: typed_drivers
SELECT driver_id, driver_ref, driver_number, driver_code, forename, surname, dob AS date_of_birth, nationality,
  source_file, ingested_at
FROM typed_drivers
WHERE driver_id IS NOT NULL
