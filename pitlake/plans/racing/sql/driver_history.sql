-- uses: stream_prepared_drivers
SELECT * EXCLUDE (source_file, ingested_at, state), ingested_at AS valid_from,
  lead(ingested_at) OVER (PARTITION BY driver_id ORDER BY ingested_at) AS valid_to
FROM (
  SELECT *
  FROM (
    SELECT *, (driver_ref, driver_number, driver_code, forename, surname, date_of_birth, nationality) AS state
    FROM stream_prepared_drivers
    QUALIFY row_number() OVER (PARTITION BY driver_id, ingested_at ORDER BY driver_ref DESC, driver_number DESC,
      driver_code DESC, forename DESC, surname DESC, date_of_birth DESC, nationality DESC) = 1
  )
  QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY driver_id ORDER BY ingested_at)
)
